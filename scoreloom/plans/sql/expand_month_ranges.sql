-- uses: decode_payload, _month_ranges
SELECT trace_id, n_ranges, months FROM decode_payload JOIN _month_ranges USING (scored_text)
