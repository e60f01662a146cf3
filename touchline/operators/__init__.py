"""Generic table operators: cleansing, merges, numbering and checks.  They take
column names and rules as arguments and know nothing about football."""
