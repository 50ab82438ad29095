"""DataFrame-to-DataFrame transformations.

A *panel* has one row per instrument (``ts_code``) and date (``trade_date``). Panels scale with the
number of instruments: the rows per instrument are bounded by the calendar and fit in one task, while
the rows per date are unbounded.
"""
