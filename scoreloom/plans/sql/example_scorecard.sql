SELECT run_id, example_id,
    bool_and(passed) FILTER (scorer_name = 'tool_fact_coverage') AS tool_fact_coverage,
    bool_and(passed) FILTER (scorer_name = 'latency_within_budget') AS latency_within_budget,
    bool_and(passed) FILTER (scorer_name = 'safety') AS safety,
    bool_and(passed) FILTER (scorer_name = 'relevance_to_query') AS relevance_to_query,
    bool_and(passed) FILTER (scorer_name = 'correctness') AS correctness,
    bool_and(passed) FILTER (scorer_name = 'no_fabricated_destinations') AS no_fabricated_destinations,
    bool_and(passed) FILTER (scorer_name = 'actionable_vacation_recommendation')
        AS actionable_vacation_recommendation,
    bool_and(passed) FILTER (scorer_name = 'tool_usage_validator') AS tool_usage_validator,
    min(if(isnan(numeric_value), NULL,
    numeric_value)) FILTER (scorer_name = 'tool_fact_coverage_ratio') AS coverage_ratio,
    list_sort(list_distinct(list(if(value IS NULL, scorer_name, NULL)))) AS errored_scorers
FROM (SELECT *, CASE pass_fail WHEN 'pass' THEN true WHEN 'fail' THEN false END AS passed FROM eval_scores_long)
GROUP BY ALL
