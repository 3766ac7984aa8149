-- uses: validate_polls
SELECT sheet_id, poll_ts FROM validate_polls WHERE verdict = 'accepted'
