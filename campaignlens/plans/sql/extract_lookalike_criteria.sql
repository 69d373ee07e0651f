-- Enabled lookalike user-list criteria with the list id.
SELECT DISTINCT criterion_id,
       TRY_CAST(string_split(user_list, '/')[-1] AS BIGINT) AS user_list_id
FROM ad_group_criterion
WHERE criterion_type = 'USER_LIST' AND user_list_type = 'LOOKALIKE' AND status = 'ENABLED'
