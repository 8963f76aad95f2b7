"""DataFrame operators of the post-buy report and its audits.

Each function takes DataFrames and returns a lazy DataFrame; nothing is
collected to the driver.  Request-level sections are computed per campaign
first (aggregated map-side) and joined to the request table afterwards, so a
campaign asked for several times is aggregated once and a hot campaign never
lands in one task as raw rows.
"""
