-- Distinct dashboard link id per mapped account.
SELECT DISTINCT customer_id AS account_id, ocid FROM ocid_mapping
