-- uses: deal_records
SELECT * FROM deal_records
