-- uses: first_arrivals
SELECT * EXCLUDE (arrival_id, received_at), arrival_id FROM first_arrivals
