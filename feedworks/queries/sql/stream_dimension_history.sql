-- uses: history_repair
SELECT * FROM history_repair
