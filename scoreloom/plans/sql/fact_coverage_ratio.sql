-- uses: _coverage
SELECT trace_id, n_expected, n_matched, missed, ratio FROM _coverage WHERE traced
