SELECT
    question_id,
    coalesce(
        outcome,
        if(
            EXISTS (FROM granted_scopes a WHERE a.user_id = q.user_id AND a.tenant_id = q.tenant_id),
            'bad_scope', 'no_grant'
        )
    ) AS decision,
    if(outcome = 'allowed', level, NULL) AS scope_level, if(outcome = 'allowed', place, NULL) AS scope_value
FROM questions q
LEFT JOIN granted_scopes s
    ON s.user_id = q.user_id AND s.tenant_id = q.tenant_id AND coalesce(asked_scope = level, is_default)
