-- uses: lead_records
SELECT * FROM lead_records
