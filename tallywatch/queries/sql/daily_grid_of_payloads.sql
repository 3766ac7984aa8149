-- uses: ingest_payloads
SELECT * FROM ingest_payloads WHERE tab = 'daily'
