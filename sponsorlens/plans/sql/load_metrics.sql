-- uses: first_arrivals
SELECT * EXCLUDE (arrival_id, received_at) FROM first_arrivals
