-- uses: last_action_wins
SELECT * FROM last_action_wins
