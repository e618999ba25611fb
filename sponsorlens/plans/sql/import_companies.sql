-- uses: judged_uploads
SELECT upload_id,
       (SELECT coalesce(max(company_id), 0) FROM parent_companies)
           + row_number() OVER (ORDER BY upload_id) AS company_id,
       fields['company_name'] AS company_name,
       fields['founding_date']::DATE AS founding_date
FROM judged_uploads
WHERE target_table = 'parent_companies' AND status = 'ok'
