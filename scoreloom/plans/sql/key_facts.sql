-- uses: _example_truth
SELECT record_id, expected_key_facts FROM _example_truth WHERE month = 1
