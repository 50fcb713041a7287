-- uses: first_pass_flags_asrun, guilt_by_association_asrun
SELECT account_id FROM first_pass_flags_asrun WHERE any_flag
UNION ALL
SELECT account_id FROM guilt_by_association_asrun
