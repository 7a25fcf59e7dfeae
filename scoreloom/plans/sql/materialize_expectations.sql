-- uses: _example_truth
SELECT record_id, expected_facts, expected_keywords FROM _example_truth WHERE month = 1
