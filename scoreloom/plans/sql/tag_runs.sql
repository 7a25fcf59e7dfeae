WITH args AS (
    SELECT run_id, 0 AS nth, 'run_type=' || if(dry_run, 'dry_run', 'scheduled') AS arg FROM tracking_runs
    UNION ALL SELECT run_id, generate_subscripts(tag_args, 1), unnest(tag_args) FROM tracking_runs
), final AS (
    SELECT run_id, split_part(arg, '=', 1) AS tag_key, arg_max(arg[instr(arg, '=') + 1:], nth) AS tag_value
    FROM args WHERE contains(arg, '=') GROUP BY ALL
)
SELECT *, bool_or(tag_key = 'run_type' AND tag_value = 'dry_run') OVER (PARTITION BY run_id) AS is_dry_run FROM final
