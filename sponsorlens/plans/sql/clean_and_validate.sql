-- uses: audit_nulls, audit_creator_completeness, audit_duplicate_keys, audit_numeric_ranges
-- uses: audit_dates, normalize_text_case, audit_verification_status
SELECT *,
       unexpected_nulls + duplicate_groups + range_issues + date_issues AS total_issues,
       total_issues = 0 AS is_clean
FROM (
    SELECT (SELECT sum(null_count)::BIGINT FROM audit_nulls WHERE NOT is_expected)
        AS unexpected_nulls,
           (SELECT count(*) - count(payment_amount) FROM collaborations) AS payment_nulls,
           (SELECT total_incomplete FROM audit_creator_completeness) AS incomplete_creators,
           (SELECT count(*) FROM audit_duplicate_keys) AS duplicate_groups,
           (SELECT sum(violations)::BIGINT FROM audit_numeric_ranges) AS range_issues,
           (SELECT sum(violations)::BIGINT FROM audit_dates) AS date_issues,
           (SELECT count(*) FROM normalize_text_case) AS text_fixes,
           (SELECT unverified FROM audit_verification_status) AS unverified_rows,
           0::BIGINT AS rows_discarded
)
