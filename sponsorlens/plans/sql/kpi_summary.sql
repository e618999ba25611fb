-- uses: kpi_arrivals
SELECT * EXCLUDE (received_at) FROM kpi_arrivals
