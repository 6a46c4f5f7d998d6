-- uses: expand_rules, rule_decisions
SELECT file_id, line_id, r.customer_id, count(e.scope) AS agencies_matched, count(d.scope) AS agencies_decided,
       CASE WHEN count(e.scope) = 0 THEN 'unmatched' WHEN count(d.scope) = 0 THEN 'overridden' ELSE 'effective' END AS status
FROM (SELECT DISTINCT file_id, line_id, customer_id FROM optin_rules) r
LEFT JOIN expand_rules e USING (file_id, line_id)
LEFT JOIN (FROM rule_decisions WHERE snapshot_dt = DATE '2024-03-14') d USING (file_id, line_id, agency_cd)
GROUP BY ALL
