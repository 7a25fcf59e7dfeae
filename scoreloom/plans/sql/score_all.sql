-- uses: _feedback
SELECT * EXCLUDE (traced) FROM _feedback WHERE traced
