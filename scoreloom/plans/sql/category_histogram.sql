SELECT set_id, tags.category AS category, count(*) AS n_examples,
    count(*) / sum(count(*)) OVER (PARTITION BY set_id) AS share
FROM eval_examples
GROUP BY set_id, tags.category
