-- uses: _truth
SELECT e.record_id, t.*
FROM eval_examples e JOIN _truth t ON t.agent_name = e.agent_name AND t.spec IS NOT DISTINCT FROM e.spec
