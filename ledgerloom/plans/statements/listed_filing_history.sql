-- needs: clean_filings
SELECT * FROM clean_filings WHERE company_id IN (SELECT company_id FROM listings)
