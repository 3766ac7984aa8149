-- uses: render_status as messages, addressed_messages
SELECT * FROM addressed_messages
