-- uses: replay_ledger
SELECT * EXCLUDE (previous_value) FROM replay_ledger
