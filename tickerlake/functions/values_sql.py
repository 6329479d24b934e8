"""DuckDB versions of the casting and time helpers, used in the reference SQL that the jobs are tested against."""

from tickerlake.functions.clock import MAX_EPOCH_SECONDS


def numeric(text: str) -> str:
    value = f"TRY_CAST({text} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"IF(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def whole_number(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT)"


def real_date(text: str) -> str:
    return rf"IF(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND ({text}) >= '0001', TRY_CAST({text} AS DATE), NULL)"


def is_valid_epoch(seconds: str) -> str:
    return f"{seconds} BETWEEN 1 AND {MAX_EPOCH_SECONDS}"


def epoch_timestamp(seconds: str) -> str:
    return f"make_timestamp(IF({seconds} BETWEEN 0 AND {MAX_EPOCH_SECONDS}, {seconds}, NULL) * 1000000)"


def epoch_day(seconds: str) -> str:
    return f"CAST({epoch_timestamp(seconds)} AS DATE)"


def utc_timestamp(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"
