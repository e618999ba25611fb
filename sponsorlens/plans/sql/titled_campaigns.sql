-- uses: title_cases
SELECT campaigns.* REPLACE (kind.titled AS campaign_type, goal.titled AS campaign_goal)
FROM campaigns
LEFT JOIN title_cases AS kind ON kind.label = campaign_type
LEFT JOIN title_cases AS goal ON goal.label = campaign_goal
