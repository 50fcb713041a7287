-- uses: first_pass_flags_asrun, guilt_by_association_asrun, flagged_accounts_asrun, similar_to_flagged_asrun
SELECT * EXCLUDE (any_flag),
    (account_id IN (SELECT account_id FROM guilt_by_association_asrun))::INT AS guilt_by_association_flag,
    (account_id IN (SELECT account_id FROM flagged_accounts_asrun))::INT AS flagged,
    (account_id IN (SELECT account_id FROM similar_to_flagged_asrun))::INT AS similar_to_flagged_flag
FROM first_pass_flags_asrun
