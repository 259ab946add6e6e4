"""Table operators: staging and cleaning, the star schema, reports, dashboard views,
lake audits, loads and analytics.  Each takes and returns DataFrames."""
