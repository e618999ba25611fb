"""Reports over the KPI table.

Each topic module transforms KPI rows into a result, so reports also work on a filtered table;
`jobs` runs them against a folder. Means are computed over KPI rows, so campaigns are weighted by
row count, and rates are means of daily rates rather than ratios of totals. Nulls sort as the
largest value, and large reports add tiebreakers so that equal values don't skew a single sort task.
"""
