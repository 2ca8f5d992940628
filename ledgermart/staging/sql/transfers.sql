SELECT * FROM postings WHERE partner_bank_code IS NOT NULL AND partner_account IS NOT NULL
