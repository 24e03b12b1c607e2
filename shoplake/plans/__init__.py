"""Table definitions, reports and analyses, and the jobs that build and refresh them.

Table definitions are pure DataFrame functions: they neither read, write nor
look at the clock. Full builds and incremental refreshes wrap the same
definitions, so each table is defined once.
"""
