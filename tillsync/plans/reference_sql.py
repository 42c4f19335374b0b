"""Shared fragments of the reference SQL that states what several jobs return.

The reference SQL of a job sits beside the job as a top-level constant; it
is plain SQL over the source tables, used by the tests as an independent
statement of each result.
"""

# Calendar date written yyyy-MM-dd at the start of the trimmed bill date text.
BILL_DAY = (
    "try_cast(nullif(regexp_extract(regexp_replace(billdate, '^\\s+|\\s+$', '', 'g'), "
    "'(?s)^(\\d{4}-\\d{2}-\\d{2})(?:[ T].*)?$', 1), '') AS DATE)"
)
# The first 19 characters of the bill date read as yyyy-MM-dd HH:mm:ss.
BILL_TIME = "try_strptime(substr(billdate, 1, 19), '%Y-%m-%d %H:%M:%S')"
# Savings of a line: promotion, total discount and loyalty discount.
SAVINGS = "(promoamt + toataldiscountamt + loyaltydiscount)"
# Division compared without case or surrounding white space.
DIVISION = "upper(regexp_replace(division, '^\\s+|\\s+$', '', 'g'))"
# MD5 hex of a value's text without leading/trailing characters at or below U+0020.
MASK = "md5(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))"
