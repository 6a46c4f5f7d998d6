-- The data lines of the accepted snapshots.
-- uses: staged_lines, snapshot_validation
SELECT source_cd, stamp, member, f
FROM staged_lines JOIN snapshot_validation USING (bundle)
WHERE kind = 'snapshot' AND verdict = 'accepted'
