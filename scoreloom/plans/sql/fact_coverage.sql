-- uses: _coverage
SELECT trace_id, rule, verdict,
    CASE
        WHEN rule = 'no_tool_needed' THEN 'The question needs no tool, so there is nothing to ground.'
        WHEN rule = 'no_facts' THEN 'The example expects no facts.'
        WHEN rule IN ('all', 'any') THEN printf('Found %d of %d facts; needs %s.', n_matched, n_expected, rule)
        WHEN verdict = 'yes' THEN 'Points to a supported city and states no data for the requested one.'
        ELSE 'Names no supported city, or states data for a city that has none.'
    END AS rationale
FROM _coverage
WHERE traced
