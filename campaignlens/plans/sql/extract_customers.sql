-- Account names, currencies and enhanced-conversions flags.
SELECT account_id, account_name, currency_code, ecl_enabled FROM ads_account
