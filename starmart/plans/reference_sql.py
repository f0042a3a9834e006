"""Reference SQL (DuckDB dialect) for the jobs in ``starmart.plans.jobs``.

Each constant states, independently of the Spark code, what one job returns,
over the loan tables registered as views under their own names. The tests run
them in DuckDB and compare with the Spark results. They are plain SELECTs
written for clarity, not speed; shared pieces (the feed parsers, the staged
rows, the dimension builds) are common table expressions defined once below.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMP '2025-07-01 02:00:00'"
PRIOR_RUN_TS = "TIMESTAMP '2025-04-01 02:00:13'"
NULL_KEY = "'_dbt_utils_surrogate_key_null_'"

FEED_COLUMNS = (
    "id", "address_state", "application_type", "emp_length", "emp_title", "grade",
    "home_ownership", "issue_date", "last_credit_pull_date", "last_payment_date",
    "next_payment_date", "last_updated", "loan_status", "member_id", "purpose", "sub_grade",
    "term", "verification_status", "annual_income", "dti", "installment", "int_rate",
    "loan_amount", "total_acc", "total_payment", "is_deleted",
)
STAGED_COLUMNS = ("loan_id",) + FEED_COLUMNS[1:] + ("source_system",)
MEASURES = ("annual_income", "dti", "installment", "int_rate", "loan_amount", "total_acc",
            "total_payment")
DATES = ("issue_date", "last_credit_pull_date", "last_payment_date", "next_payment_date")
FACT_BASE_COLUMNS = (
    "loan_id", "member_id", "grade", "sub_grade", "purpose", "loan_status", "term",
    "verification_status", "address_state", "annual_income", "loan_amount", "int_rate",
    "installment", "total_acc", "total_payment", "dti", "issue_date", "last_payment_date",
    "next_payment_date", "last_credit_pull_date", "last_updated", "is_deleted",
)
STAGED = ", ".join(STAGED_COLUMNS)


# -- parsers -------------------------------------------------------------------

def _number(c: str) -> str:
    t = f"replace(CAST({c} AS VARCHAR), ',', '')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST({t} AS DOUBLE) END"


def _ydm(c: str) -> str:
    y, m, d = f"substr({c}, 1, 4)", f"substr({c}, 9, 2)", f"substr({c}, 6, 2)"
    return (f"CASE WHEN regexp_matches({y}, '^[0-9]{{4}}$') AND regexp_matches({m}, '^[0-9]{{1,2}}$')"
            f" AND regexp_matches({d}, '^[0-9]{{1,2}}$')"
            f" THEN try_strptime({y} || '-' || {m} || '-' || {d}, '%Y-%m-%d') END")


def _mdy(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')"
            f" THEN try_strptime({c}, '%m/%d/%Y') END")


def _dmy(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}( .*)?$')"
            f" THEN try_strptime(regexp_extract({c}, '^([0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}})', 1),"
            f" '%d-%m-%Y') END")


_DB_DATES = {"issue_date": _ydm, "last_credit_pull_date": _mdy, "last_payment_date": _mdy,
             "next_payment_date": _mdy}
_API_DATES = {c: _dmy for c in (*DATES, "last_updated")}


def _conformed(table: str, source: str, dates: dict, keep: str = "") -> str:
    cols, checks = [], []
    for c in STAGED_COLUMNS:
        if c == "loan_id":
            cols.append("CAST(id AS VARCHAR) AS loan_id")
        elif c == "member_id":
            cols.append("CAST(member_id AS VARCHAR) AS member_id")
        elif c in dates:
            cols.append(f"{dates[c](c)} AS {c}")
            checks.append((c, dates[c](c)))
        elif c in MEASURES:
            cols.append(f"{_number(c)} AS {c}")
            checks.append((c, _number(c)))
        elif c == "is_deleted":
            cols.append("coalesce(CAST(is_deleted AS VARCHAR) IN ('1', 'true', 'True', 't', 'T'),"
                        " false) AS is_deleted")
        elif c == "source_system":
            cols.append(f"'{source}' AS source_system")
        else:
            cols.append(c)
    bad = " OR ".join(f"({c} IS NOT NULL AND ({expr}) IS NULL)" for c, expr in checks)
    fails = ", ".join(
        f"CASE WHEN {c} IS NOT NULL AND ({expr}) IS NULL THEN '{c}' END" for c, expr in checks)
    raws = ", ".join(f"CAST({c} AS VARCHAR)" for c, _ in checks)
    return (f"SELECT {', '.join(cols)}, ({bad}) AS bad, [{fails}] AS failed_columns,"
            f" [{raws}] AS raw_values{keep} FROM {table}")


CONFORMED_CTE = (
    "conformed AS ("
    + _conformed("sqlsrv_loan_data", "sqlserver", _DB_DATES)
    + " UNION ALL BY NAME "
    + _conformed("api_loan_data", "api", _API_DATES)
    + "), staged AS (SELECT " + STAGED + " FROM conformed WHERE NOT bad)"
)


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


# -- staging -------------------------------------------------------------------

STAGE_LOANS_FULL = _with(CONFORMED_CTE) + f"SELECT {STAGED} FROM staged"

RAW_FEED_VALIDATION = _with(CONFORMED_CTE) + """
SELECT source_system, loan_id, column_name, raw_value FROM (
  SELECT source_system, loan_id, unnest(failed_columns) AS column_name, unnest(raw_values) AS raw_value
  FROM conformed WHERE bad)
WHERE column_name IS NOT NULL"""

_INCREMENTAL_STAGING_CTE = (
    "wm AS (SELECT coalesce(max(last_updated), TIMESTAMP '1900-01-01') AS w FROM stg_loans_prev), "
    "batch AS (SELECT * FROM staged WHERE last_updated > (SELECT w FROM wm)), "
    f"s AS (SELECT {STAGED} FROM stg_loans_prev WHERE loan_id NOT IN "
    "(SELECT loan_id FROM batch WHERE loan_id IS NOT NULL) "
    f"UNION ALL SELECT {STAGED} FROM batch)"
)

STAGE_LOANS_INCREMENTAL = _with(CONFORMED_CTE, _INCREMENTAL_STAGING_CTE) + "SELECT * FROM s"

UPSERT_BY_KEY = _with(CONFORMED_CTE) + f"""
SELECT {STAGED} FROM stg_loans_prev
WHERE loan_id NOT IN (SELECT loan_id FROM staged WHERE source_system = 'api' AND loan_id IS NOT NULL)
UNION ALL SELECT {STAGED} FROM staged WHERE source_system = 'api'"""

EXTRACT_DB_FEED = "SELECT * FROM sqlsrv_loan_data"


# -- dimensions ------------------------------------------------------------------

def _members_cte(name: str, source: str) -> str:
    """Customer members of a staged source: attributes of the newest live row."""
    return (
        f"{name} AS (SELECT member_id AS customer_id, emp_title, emp_length, home_ownership FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY last_updated DESC NULLS LAST,"
        f" loan_id DESC, (source_system = 'sqlserver') DESC) AS rn FROM {source}"
        f" WHERE NOT is_deleted AND member_id IS NOT NULL) WHERE rn = 1)")


def _simple_dim(sk: str, key: str, source: str, stamp: str) -> str:
    return (f"SELECT md5({key}) AS {sk}, {key}, {stamp} AS valid_from,"
            f" CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current"
            f" FROM (SELECT DISTINCT {key} FROM {source} WHERE NOT is_deleted AND {key} IS NOT NULL)")


def _creditgrade_dim(source: str, stamp: str) -> str:
    return (f"SELECT md5(coalesce(grade, {NULL_KEY}) || '-' || coalesce(sub_grade, {NULL_KEY}))"
            f" AS creditgrade_sk, grade, sub_grade, {stamp} AS valid_from,"
            f" CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current"
            f" FROM (SELECT DISTINCT grade, sub_grade FROM {source} WHERE NOT is_deleted)")


def _status_category(c: str, good: str = "'Fully Paid', 'Current'") -> str:
    return (f"CASE WHEN {c} IN ({good}) THEN 'Good Loan' WHEN {c} = 'Charged Off' THEN 'Bad Loan'"
            f" ELSE 'Other' END")


def _loanstatus_dim(source: str, stamp: str, good: str = "'Fully Paid', 'Current'") -> str:
    return (f"SELECT md5(loan_status) AS loanstatus_sk, loan_status,"
            f" {_status_category('loan_status', good)} AS loan_status_category, {stamp} AS valid_from,"
            f" CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current"
            f" FROM (SELECT DISTINCT loan_status FROM {source}"
            f" WHERE NOT is_deleted AND loan_status IS NOT NULL)")


def _customer_dim(members: str, stamp: str) -> str:
    return (f"SELECT md5(customer_id) AS customer_sk, customer_id, emp_title, emp_length,"
            f" home_ownership, {stamp} AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,"
            f" true AS is_current FROM {members}")


def _dims_ctes(source: str, stamp: str, prefix: str = "") -> str:
    return ", ".join([
        _members_cte(f"{prefix}members", source),
        f"{prefix}dim_customer AS ({_customer_dim(prefix + 'members', stamp)})",
        f"{prefix}dim_creditgrade AS ({_creditgrade_dim(source, stamp)})",
        f"{prefix}dim_loanstatus AS ({_loanstatus_dim(source, stamp)})",
        f"{prefix}dim_location AS ({_simple_dim('location_sk', 'address_state', source, stamp)})",
        f"{prefix}dim_purpose AS ({_simple_dim('purpose_sk', 'purpose', source, stamp)})",
        f"{prefix}dim_term AS ({_simple_dim('term_sk', 'term', source, stamp)})",
        f"{prefix}dim_verification AS"
        f" ({_simple_dim('verification_sk', 'verification_status', source, stamp)})",
    ])


DIM_CUSTOMER_FULL = _with(_members_cte("members", "stg_loans_prev")) + _customer_dim("members", RUN_TS)
DIM_CREDITGRADE_FULL = _creditgrade_dim("stg_loans_prev", RUN_TS)
DIM_LOANSTATUS_FULL = _loanstatus_dim("stg_loans_prev", RUN_TS)
DIM_LOCATION_FULL = _simple_dim("location_sk", "address_state", "stg_loans_prev", RUN_TS)
DIM_PURPOSE_FULL = _simple_dim("purpose_sk", "purpose", "stg_loans_prev", RUN_TS)
DIM_TERM_FULL = _simple_dim("term_sk", "term", "stg_loans_prev", RUN_TS)
DIM_VERIFICATION_FULL = _simple_dim("verification_sk", "verification_status", "stg_loans_prev",
                                    RUN_TS)


def _customer_merge(previous: str, members: str, null_safe: bool) -> str:
    attrs = ("emp_title", "emp_length", "home_ownership")
    if null_safe:
        differs = " OR ".join(f"p.{a} IS DISTINCT FROM s.{a}" for a in attrs)
    else:
        differs = " OR ".join(f"coalesce(p.{a} <> s.{a}, false)" for a in attrs)
    close = f"(p.is_current AND s.customer_id IS NOT NULL AND ({differs}))"
    return f"""
SELECT p.customer_sk, p.customer_id, p.emp_title, p.emp_length, p.home_ownership, p.valid_from,
       CASE WHEN {close} THEN {RUN_TS} ELSE p.valid_to END AS valid_to,
       CASE WHEN {close} THEN false ELSE p.is_current END AS is_current
FROM {previous} p LEFT JOIN {members} s ON p.customer_id = s.customer_id
UNION ALL
SELECT md5(customer_id), customer_id, emp_title, emp_length, home_ownership, {RUN_TS},
       CAST(NULL AS TIMESTAMP), true
FROM {members} WHERE customer_id NOT IN (
  SELECT p.customer_id FROM {previous} p JOIN {members} s ON p.customer_id = s.customer_id
  WHERE p.is_current AND NOT ({differs}))"""


DIM_CUSTOMER_INCREMENTAL = (_with(_members_cte("members", "stg_loans_prev"))
                            + _customer_merge("dim_customer_prev", "members", True))
DIM_CUSTOMER_INCREMENTAL_NOT_NULL_SAFE = (_with(_members_cte("members", "stg_loans_prev"))
                                          + _customer_merge("dim_customer_prev", "members", False))

# The changed category rule: 'In Grace Period' also counts as a good loan.
_RECATEGORIZED_GOOD = "'Fully Paid', 'Current', 'In Grace Period'"
DIM_LOANSTATUS_RECATEGORIZE = _with(
    f"prev AS ({_loanstatus_dim('stg_loans_prev', PRIOR_RUN_TS)})",
    f"src AS ({_loanstatus_dim('stg_loans_prev', RUN_TS, good=_RECATEGORIZED_GOOD)})",
) + f"""
SELECT p.loanstatus_sk, p.loan_status, p.loan_status_category, p.valid_from,
       CASE WHEN s.loan_status_category <> p.loan_status_category THEN {RUN_TS} ELSE p.valid_to END
         AS valid_to,
       CASE WHEN s.loan_status_category <> p.loan_status_category THEN false ELSE p.is_current END
         AS is_current
FROM prev p LEFT JOIN src s ON p.loan_status = s.loan_status
UNION ALL
SELECT s.* FROM src s JOIN prev p ON p.loan_status = s.loan_status
WHERE s.loan_status_category <> p.loan_status_category"""


# -- facts ---------------------------------------------------------------------

FACT_BASE_FULL = f"SELECT {', '.join(FACT_BASE_COLUMNS)} FROM stg_loans_prev WHERE NOT is_deleted"

_KEYED_FACT = """
SELECT loan_id,
       CASE WHEN member_id IS NOT NULL THEN md5(member_id) END AS customer_sk,
       CASE WHEN purpose IS NOT NULL THEN md5(purpose) END AS purpose_sk,
       CASE WHEN grade IS NOT NULL AND sub_grade IS NOT NULL
            THEN md5(grade || '-' || sub_grade) END AS creditgrade_sk,
       CASE WHEN loan_status IS NOT NULL THEN md5(loan_status) END AS loanstatus_sk,
       CASE WHEN term IS NOT NULL THEN md5(term) END AS term_sk,
       CASE WHEN verification_status IS NOT NULL THEN md5(verification_status) END AS verification_sk,
       CASE WHEN address_state IS NOT NULL THEN md5(address_state) END AS location_sk,
       annual_income, loan_amount, int_rate, installment, total_payment, total_acc, dti,
       issue_date, last_payment_date, next_payment_date, last_updated
FROM {source}"""

FACT_LOAN_FULL = _KEYED_FACT.format(source="stg_loans_prev WHERE NOT is_deleted")

LOAN_MART_WIDE_VIEW = _with(_members_cte("members", "stg_loans_prev")) + f"""
SELECT loan_id, customer_id, members.emp_title, members.emp_length, members.home_ownership, purpose,
       CASE WHEN sub_grade IS NOT NULL THEN grade END AS grade,
       CASE WHEN grade IS NOT NULL THEN sub_grade END AS sub_grade, loan_status,
       CASE WHEN loan_status IS NOT NULL THEN {_status_category('loan_status')} END AS loan_status_category,
       term, verification_status, address_state, annual_income, dti, installment, int_rate, loan_amount,
       total_acc, total_payment, issue_date, last_payment_date, next_payment_date, last_updated
FROM stg_loans_prev staged LEFT JOIN members ON customer_id = member_id
WHERE NOT is_deleted"""

# The incremental load on stored state: staging S, its increment over each fact's
# own watermark, and keys by each dimension's rule (every live key of S is in
# its dimension after the load).
_INCREMENT_CTES = (
    "pfb AS (SELECT * FROM stg_loans_prev WHERE NOT is_deleted), "
    "w AS (SELECT coalesce(max(last_updated), TIMESTAMP '1900-01-01') AS w FROM pfb), "
    "inc AS (SELECT * FROM s WHERE last_updated > (SELECT w FROM w))"
)

FACT_BASE_INCREMENTAL = _with(CONFORMED_CTE, _INCREMENTAL_STAGING_CTE, _INCREMENT_CTES) + f"""
SELECT {', '.join(FACT_BASE_COLUMNS)} FROM pfb
WHERE loan_id NOT IN (SELECT loan_id FROM inc WHERE loan_id IS NOT NULL)
UNION ALL SELECT {', '.join(FACT_BASE_COLUMNS)} FROM inc WHERE NOT is_deleted"""


def _fact_loan_incremental(keep_deletes: bool) -> str:
    replaced = "inc WHERE NOT is_deleted AND loan_id IS NOT NULL" if keep_deletes else \
        "inc WHERE loan_id IS NOT NULL"
    return (_with(CONFORMED_CTE, _INCREMENTAL_STAGING_CTE, _INCREMENT_CTES)
            + _KEYED_FACT.format(source="pfb")
            + f" WHERE loan_id NOT IN (SELECT loan_id FROM {replaced})"
            + " UNION ALL " + _KEYED_FACT.format(source="(SELECT * FROM inc WHERE NOT is_deleted)"))


FACT_LOAN_INCREMENTAL = _fact_loan_incremental(keep_deletes=False)
FACT_INCREMENTAL_KEEP_DELETES = _fact_loan_incremental(keep_deletes=True)

RECONCILE_INCREMENTAL_VS_FULL = _with(CONFORMED_CTE, _INCREMENTAL_STAGING_CTE, _INCREMENT_CTES) + f"""
, a AS (SELECT {', '.join(FACT_BASE_COLUMNS)} FROM pfb
        WHERE loan_id NOT IN (SELECT loan_id FROM inc WHERE loan_id IS NOT NULL)
        UNION ALL SELECT {', '.join(FACT_BASE_COLUMNS)} FROM inc WHERE NOT is_deleted),
  b AS (SELECT {', '.join(FACT_BASE_COLUMNS)} FROM s WHERE NOT is_deleted),
  d AS (SELECT loan_id FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
        UNION SELECT loan_id FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)),
  na AS (SELECT loan_id, count(*) AS n FROM a GROUP BY loan_id),
  nb AS (SELECT loan_id, count(*) AS n FROM b GROUP BY loan_id)
SELECT d.loan_id, coalesce(na.n, 0) AS n_incremental, coalesce(nb.n, 0) AS n_full,
       CASE WHEN coalesce(na.n, 0) = 0 THEN 'missing' WHEN coalesce(nb.n, 0) = 0 THEN 'extra'
            ELSE 'changed' END AS kind
FROM d LEFT JOIN na ON d.loan_id IS NOT DISTINCT FROM na.loan_id
       LEFT JOIN nb ON d.loan_id IS NOT DISTINCT FROM nb.loan_id"""


def _insert_only_dims() -> str:
    def part(name, sk, k1, k2, prev_sql, src_sql, keys):
        match = " AND ".join(f"p.{k} IS NOT DISTINCT FROM s.{k}" for k in keys)
        return (f"SELECT '{name}' AS dimension, {sk} AS sk, {k1} AS key_1, {k2} AS key_2,"
                f" valid_from, valid_to, is_current FROM ({prev_sql})"
                f" UNION ALL SELECT '{name}', s.{sk}, s.{k1}, {('s.' + k2) if k2 != 'NULL' else 'NULL'},"
                f" s.valid_from, s.valid_to, s.is_current FROM ({src_sql}) s"
                f" WHERE NOT EXISTS (SELECT 1 FROM ({prev_sql}) p WHERE {match})")
    specs = [
        ("dim_creditgrade", "creditgrade_sk", "grade", "sub_grade",
         _creditgrade_dim("stg_loans_prev", PRIOR_RUN_TS), _creditgrade_dim("s", RUN_TS),
         ("grade", "sub_grade")),
        ("dim_loanstatus", "loanstatus_sk", "loan_status", "loan_status_category",
         _loanstatus_dim("stg_loans_prev", PRIOR_RUN_TS), _loanstatus_dim("s", RUN_TS),
         ("loan_status",)),
    ]
    for name, sk, key in (("dim_location", "location_sk", "address_state"),
                          ("dim_purpose", "purpose_sk", "purpose"),
                          ("dim_term", "term_sk", "term"),
                          ("dim_verification", "verification_sk", "verification_status")):
        specs.append((name, sk, key, "NULL", _simple_dim(sk, key, "stg_loans_prev", PRIOR_RUN_TS),
                      _simple_dim(sk, key, "s", RUN_TS), (key,)))
    return (_with(CONFORMED_CTE, _INCREMENTAL_STAGING_CTE)
            + " UNION ALL ".join(part(*spec) for spec in specs))


INSERT_ONLY_DIMS_INCREMENTAL = _insert_only_dims()


# -- checks --------------------------------------------------------------------

CHECK_UNIQUE = """
SELECT 'stg_loans_prev' AS table_name, 'loan_id' AS column_name, loan_id AS value, count(*) AS n_rows
FROM stg_loans_prev WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer_prev', 'customer_sk', customer_sk, count(*)
FROM dim_customer_prev WHERE customer_sk IS NOT NULL GROUP BY customer_sk HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer_prev_current', 'customer_sk', customer_sk, count(*)
FROM dim_customer_prev WHERE is_current AND customer_sk IS NOT NULL GROUP BY customer_sk
HAVING count(*) > 1"""

_CUSTOMER_COLUMNS = ("customer_sk", "customer_id", "emp_title", "emp_length", "home_ownership",
                     "valid_from", "valid_to", "is_current")
CHECK_NOT_NULL = " UNION ALL ".join(
    [f"SELECT 'stg_loans_prev' AS table_name, '{c}' AS column_name,"
     f" count(*) - count({c}) AS null_rows, count(*) AS total_rows FROM stg_loans_prev"
     for c in STAGED_COLUMNS]
    + [f"SELECT 'dim_customer_prev', '{c}', count(*) - count({c}), count(*) FROM dim_customer_prev"
       for c in _CUSTOMER_COLUMNS])

CHECK_RELATIONSHIPS = """
SELECT loan_id, member_id, source_system FROM stg_loans_prev s
WHERE NOT is_deleted AND member_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customer_prev d WHERE d.customer_id = s.member_id)"""


def _checks_select() -> str:
    """The 23 tests over CTEs named like the mart's tables."""
    dims = (("dim_customer", "customer_sk"), ("dim_creditgrade", "creditgrade_sk"),
            ("dim_loanstatus", "loanstatus_sk"), ("dim_location", "location_sk"),
            ("dim_purpose", "purpose_sk"), ("dim_term", "term_sk"),
            ("dim_verification", "verification_sk"))
    parts = []
    for table, sk in dims:
        parts.append(f"SELECT '{table}' AS table_name, '{sk}' AS column_name, 'unique' AS check_name,"
                     f" (SELECT count(*) FROM (SELECT {sk} FROM {table} WHERE is_current AND {sk}"
                     f" IS NOT NULL GROUP BY {sk} HAVING count(*) > 1)) AS failures")
        parts.append(f"SELECT '{table}', '{sk}', 'not_null',"
                     f" (SELECT count(*) FROM {table} WHERE {sk} IS NULL)")
    parts.append("SELECT 'fact_loan', 'loan_id', 'unique', (SELECT count(*) FROM (SELECT loan_id"
                 " FROM fact_loan WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1))")
    parts.append("SELECT 'fact_loan', 'loan_id', 'not_null',"
                 " (SELECT count(*) FROM fact_loan WHERE loan_id IS NULL)")
    for table, sk in (dims[0], dims[4], dims[1], dims[2], dims[5], dims[6], dims[3]):
        parts.append(f"SELECT 'fact_loan', '{sk}', 'relationships', (SELECT count(*) FROM fact_loan f"
                     f" WHERE f.{sk} IS NOT NULL AND f.{sk} NOT IN (SELECT {sk} FROM {table}"
                     f" WHERE {sk} IS NOT NULL))")
    return "SELECT *, failures = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ")"


def _mart_checks() -> str:
    return (_with(CONFORMED_CTE, _dims_ctes("staged", RUN_TS),
                  "fact_loan AS (" + _KEYED_FACT.format(source="staged WHERE NOT is_deleted") + ")")
            + _checks_select())


MART_DATA_CHECKS = _mart_checks()


# -- reports -------------------------------------------------------------------

def _sum(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38, 6))) AS DOUBLE)"


def _mean(c: str) -> str:
    return f"(CAST(sum(CAST({c} AS DECIMAL(38, 6))) AS DOUBLE) / count({c}))"


_LIVE = "(SELECT * FROM stg_loans_prev WHERE NOT is_deleted)"

PORTFOLIO_BY_STATUS_CATEGORY = f"""
SELECT CASE WHEN loan_status IS NULL THEN NULL ELSE {_status_category('loan_status')} END
         AS loan_status_category,
       count(*) AS n_loans, {_sum('loan_amount')} AS total_loan_amount,
       {_sum('total_payment')} AS total_payment, {_mean('int_rate')} AS avg_int_rate
FROM {_LIVE} GROUP BY 1"""

MONTHLY_ISSUANCE_BY_GRADE = f"""
SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_month, grade, count(*) AS n_loans,
       {_sum('loan_amount')} AS total_loan_amount
FROM {_LIVE} WHERE issue_date IS NOT NULL GROUP BY 1, 2"""

BAD_LOAN_RATE_BY_SUB_GRADE = f"""
SELECT sub_grade, count(*) AS n_loans, count(*) FILTER (WHERE loan_status = 'Charged Off') AS n_bad,
       count(*) FILTER (WHERE loan_status = 'Charged Off') / count(*) AS bad_rate
FROM {_LIVE} WHERE sub_grade IS NOT NULL GROUP BY 1"""

CURRENT_LOANS_BY_STATE = f"""
SELECT address_state, count(*) AS n_loans, {_sum('loan_amount')} AS total_loan_amount,
       {_sum('total_payment')} AS total_payment
FROM {_LIVE} WHERE loan_status = 'Current' GROUP BY 1"""

TOP_MEMBERS_BY_AMOUNT = f"""
SELECT CAST(row_number() OVER (ORDER BY total_loan_amount DESC, member_id ASC) AS INTEGER) AS rank_no,
       member_id, n_loans, total_loan_amount
FROM (SELECT member_id, count(*) AS n_loans, coalesce({_sum('loan_amount')}, 0.0) AS total_loan_amount
      FROM {_LIVE} WHERE member_id IS NOT NULL GROUP BY 1)
ORDER BY total_loan_amount DESC, member_id ASC LIMIT 20"""

PROFILE_BY_PURPOSE = f"""
SELECT purpose, count(*) AS n_loans, {_mean('annual_income')} AS avg_annual_income,
       {_mean('dti')} AS avg_dti, {_mean('int_rate')} AS avg_int_rate
FROM {_LIVE} GROUP BY 1"""

TERM_VERIFICATION_MIX = f"""
SELECT term, verification_status, count(*) AS n_loans, count(*) / sum(count(*)) OVER () AS share
FROM {_LIVE} GROUP BY 1, 2"""

VINTAGE_PERFORMANCE = f"""
SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, count(*) AS n_loans,
       count(*) FILTER (WHERE loan_status = 'Fully Paid') AS n_fully_paid,
       count(*) FILTER (WHERE loan_status = 'Charged Off') AS n_charged_off,
       count(*) FILTER (WHERE loan_status = 'Charged Off') / count(*) AS charged_off_rate
FROM {_LIVE} WHERE issue_date IS NOT NULL GROUP BY 1"""

ROLLING_ISSUANCE_BY_STATE = f"""
SELECT address_state, month, amount,
       CAST(sum(CAST(amount AS DECIMAL(38, 6))) OVER (PARTITION BY address_state ORDER BY idx
            RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS trailing_3m
FROM (SELECT address_state, CAST(date_trunc('month', issue_date) AS DATE) AS month,
             year(issue_date) * 12 + month(issue_date) AS idx,
             coalesce({_sum('loan_amount')}, 0.0) AS amount
      FROM {_LIVE} WHERE issue_date IS NOT NULL GROUP BY 1, 2, 3)"""

FIRST_LOAN_COHORTS = f"""
SELECT CAST(date_trunc('month', first_issue) AS DATE) AS cohort_month, count(*) AS n_members,
       CAST(sum(n) AS BIGINT) AS n_loans
FROM (SELECT member_id, min(issue_date) AS first_issue, count(*) AS n FROM {_LIVE}
      WHERE member_id IS NOT NULL AND issue_date IS NOT NULL GROUP BY 1)
GROUP BY 1"""

CUSTOMER_ATTRIBUTE_CONFLICTS = f"""
SELECT member_id, count(*) AS n_loans,
       (SELECT count(*) FROM (SELECT DISTINCT emp_title, emp_length, home_ownership FROM {_LIVE} x
        WHERE x.member_id = l.member_id)) AS n_attribute_sets
FROM {_LIVE} l WHERE member_id IS NOT NULL GROUP BY member_id
HAVING n_attribute_sets > 1"""

SURROGATE_KEY_COLLISIONS = " UNION ALL ".join(
    [f"SELECT 'dim_customer' AS dimension, md5(member_id) AS sk, count(DISTINCT member_id) AS n_keys"
     f" FROM {_LIVE} WHERE member_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT member_id) > 1",
     f"SELECT 'dim_creditgrade', sk, count(*) FROM (SELECT DISTINCT grade, sub_grade,"
     f" md5(coalesce(grade, {NULL_KEY}) || '-' || coalesce(sub_grade, {NULL_KEY})) AS sk FROM {_LIVE})"
     f" GROUP BY sk HAVING count(*) > 1"]
    + [f"SELECT '{t}', md5({k}), count(DISTINCT {k}) FROM {_LIVE} WHERE {k} IS NOT NULL"
       f" GROUP BY 2 HAVING count(DISTINCT {k}) > 1"
       for t, k in (("dim_loanstatus", "loan_status"), ("dim_location", "address_state"),
                    ("dim_purpose", "purpose"), ("dim_term", "term"),
                    ("dim_verification", "verification_status"))])


# -- history ---------------------------------------------------------------------

CUSTOMER_DIMENSION_ASOF = """
SELECT * FROM dim_customer_prev
WHERE valid_from <= TIMESTAMP '2024-11-15 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-11-15 00:00:00' < valid_to)"""

CUSTOMER_CHANGE_EVENTS = " UNION ALL ".join(
    f"SELECT o.customer_sk, n.valid_from AS changed_at, '{a}' AS column_name, o.{a} AS old_value,"
    f" n.{a} AS new_value FROM dim_customer_prev o JOIN dim_customer_prev n"
    f" ON o.customer_sk = n.customer_sk AND n.valid_from = o.valid_to"
    f" WHERE NOT o.is_current AND o.{a} IS DISTINCT FROM n.{a}"
    for a in ("emp_title", "emp_length", "home_ownership"))

LOAN_CUSTOMER_ASOF = """
SELECT l.loan_id, l.member_id, l.last_updated, d.customer_sk, d.emp_title, d.emp_length,
       d.home_ownership, d.valid_from
FROM (SELECT * FROM stg_loans_prev WHERE NOT is_deleted AND member_id IS NOT NULL
      AND last_updated >= TIMESTAMP '2024-07-01') l
LEFT JOIN dim_customer_prev d
  ON d.customer_id = l.member_id AND d.valid_from <= l.last_updated
 AND (d.valid_to IS NULL OR l.last_updated < d.valid_to)"""

SCD2_HISTORY_INTEGRITY = """
WITH r AS (SELECT *, row_number() OVER () AS rid FROM dim_customer_prev),
s AS (SELECT *, row_number() OVER (PARTITION BY customer_sk
                                   ORDER BY valid_from, valid_to NULLS LAST) AS pos FROM r),
base AS (SELECT customer_sk, count(*) AS n_rows, count(*) FILTER (WHERE is_current) AS n_current
         FROM r GROUP BY 1),
ov AS (SELECT a.customer_sk, count(*) AS n FROM r a JOIN r b
       ON a.customer_sk = b.customer_sk AND a.rid < b.rid
      AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31')
      AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31')
      AND a.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31')
      AND b.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31') GROUP BY 1),
gp AS (SELECT a.customer_sk, count(*) AS n FROM s a JOIN s b
       ON a.customer_sk = b.customer_sk AND b.pos = a.pos + 1
      WHERE a.valid_to IS NOT NULL AND a.valid_to <> b.valid_from GROUP BY 1)
SELECT base.customer_sk, n_rows, n_current, coalesce(ov.n, 0) AS n_overlaps,
       coalesce(gp.n, 0) AS n_gaps
FROM base LEFT JOIN ov USING (customer_sk) LEFT JOIN gp USING (customer_sk)
WHERE n_current <> 1 OR coalesce(ov.n, 0) > 0 OR coalesce(gp.n, 0) > 0"""

AUDIT_RUN_SUMMARY = """
SELECT run_date, n_rows, n_models, load_type, min_id, max_id,
       min_id - 1 - coalesce(lag(max_id) OVER (ORDER BY run_date), 0) AS ids_skipped_before,
       total_row_count
FROM (SELECT CAST(load_time AS DATE) AS run_date, count(*) AS n_rows,
             count(DISTINCT model_name) AS n_models,
             CASE WHEN count(DISTINCT load_type) = 1 THEN min(load_type) ELSE 'Mixed' END AS load_type,
             min(id) AS min_id, max(id) AS max_id, CAST(sum(row_count) AS BIGINT) AS total_row_count
      FROM audit_log_prev GROUP BY 1)"""


# -- feeds ----------------------------------------------------------------------

DUPLICATE_LOAN_IDS = _with(CONFORMED_CTE) + """
SELECT loan_id, count(*) AS n_rows, count(*) FILTER (WHERE source_system = 'sqlserver') AS n_sqlserver,
       count(*) FILTER (WHERE source_system = 'api') AS n_api,
       count(DISTINCT last_updated) AS n_distinct_updated,
       count(*) FILTER (WHERE source_system = 'sqlserver') > 0
         AND count(*) FILTER (WHERE source_system = 'api') > 0 AS in_both_feeds
FROM staged GROUP BY loan_id HAVING count(*) > 1"""

_ALL_FEED = ", ".join(FEED_COLUMNS)
RAW_FEED_REPEATS = f"""
SELECT 'sqlserver' AS source_system, CAST(id AS VARCHAR) AS id,
       strftime(last_updated, '%Y-%m-%d %H:%M:%S.%f') AS last_updated, count(*) AS n_copies
FROM sqlsrv_loan_data GROUP BY {_ALL_FEED} HAVING count(*) > 1
UNION ALL
SELECT 'api', id, last_updated, count(*) FROM api_loan_data GROUP BY {_ALL_FEED} HAVING count(*) > 1"""

_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in STAGED_COLUMNS
                       if c not in ("loan_id", "last_updated", "source_system"))
_LATEST = ("(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY loan_id"
           " ORDER BY last_updated DESC NULLS LAST, (source_system = 'sqlserver') DESC, "
           + _TIE_BREAK + ") AS rn FROM {src}) WHERE rn = 1)")

LATEST_LOAN_VERSIONS = _with(CONFORMED_CTE) + "SELECT * FROM " + _LATEST.format(src="staged")

WATERMARK_SKIPPED_ROWS = _with(CONFORMED_CTE) + """
, wm AS (SELECT max(last_updated) AS w FROM stg_loans_prev)
SELECT source_system, loan_id, last_updated,
       CASE WHEN last_updated IS NULL THEN 'null'
            WHEN last_updated = (SELECT w FROM wm) THEN 'equal' ELSE 'late' END AS reason
FROM staged
WHERE last_updated IS NULL OR last_updated = (SELECT w FROM wm)
   OR (last_updated < (SELECT w FROM wm)
       AND loan_id NOT IN (SELECT loan_id FROM stg_loans_prev WHERE loan_id IS NOT NULL))"""

_COMPARED = [c for c in STAGED_COLUMNS if c not in ("loan_id", "source_system", "is_deleted")]
STAGING_CHANGE_SUMMARY = _with(CONFORMED_CTE) + (
    ", o AS " + _LATEST.format(src="stg_loans_prev") + ", n AS " + _LATEST.format(src="staged")
    + """
SELECT kind, count(*) AS n_loans FROM (
  SELECT CASE WHEN o.loan_id IS NULL THEN 'inserted' WHEN n.loan_id IS NULL THEN 'vanished'
              WHEN NOT o.is_deleted AND n.is_deleted THEN 'deleted'
              WHEN o.is_deleted AND NOT n.is_deleted THEN 'restored'
              WHEN """ + " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _COMPARED) + """
              THEN 'changed' ELSE 'unchanged' END AS kind
  FROM o FULL OUTER JOIN n ON o.loan_id = n.loan_id)
GROUP BY kind""")

LOAN_STATUS_TRANSITIONS = _with(CONFORMED_CTE) + (
    ", o AS " + _LATEST.format(src="stg_loans_prev") + ", n AS " + _LATEST.format(src="staged")
    + """
SELECT o.loan_status AS old_status, n.loan_status AS new_status, count(*) AS n_loans
FROM o JOIN n ON o.loan_id = n.loan_id GROUP BY 1, 2""")


# -- endpoint responses ---------------------------------------------------------------

_CLASSIFIED = """classified AS (
  SELECT *, CASE WHEN http_status <> 200 THEN 'status'
                 WHEN NOT json_valid(body) THEN 'invalid_json'
                 WHEN coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'no_data' END AS reason
  FROM api_responses)"""

API_RESPONSE_ERRORS = _with(_CLASSIFIED) + """
SELECT r.response_id, r.endpoint, r.http_status, r.reason,
       EXISTS (SELECT 1 FROM classified u WHERE u.reason IS NULL AND u.endpoint = r.endpoint
               AND u.requested_at > r.requested_at) AS recovered
FROM classified r WHERE r.reason IS NOT NULL"""


# -- monitoring ----------------------------------------------------------------------

QUARANTINE_SUMMARY = ("WITH v AS (" + RAW_FEED_VALIDATION + ") SELECT source_system, column_name,"
                      " count(*) AS n_values, count(DISTINCT loan_id) AS n_loans FROM v GROUP BY 1, 2")

FACT_KEY_COVERAGE = ("WITH f AS (" + FACT_LOAN_FULL + ") " + " UNION ALL ".join(
    f"SELECT '{k}' AS key_column, count(*) AS n_facts, count(*) - count({k}) AS n_missing,"
    f" (count(*) - count({k})) / count(*) AS missing_share FROM f"
    for k in ("customer_sk", "purpose_sk", "creditgrade_sk", "loanstatus_sk", "term_sk",
              "verification_sk", "location_sk")))


# -- endpoint records ------------------------------------------------------------------

_USABLE_RECORDS = """usable AS (
  SELECT * FROM api_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
recs AS (
  SELECT response_id, requested_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS rec
  FROM usable)"""


def _record_text(c: str) -> str:
    text = f"json_extract_string(rec, '$.{c}')"
    if c not in ("id", "member_id"):
        return f"{text} AS {c}"
    number = f"CAST(json_extract(rec, '$.{c}') AS DOUBLE)"
    return (f"CASE WHEN json_type(rec, '$.{c}') IN ('DOUBLE', 'UBIGINT', 'BIGINT')"
            f" AND {number} = floor({number}) THEN CAST(CAST({number} AS HUGEINT) AS VARCHAR)"
            f" ELSE {text} END AS {c}")


INGEST_API_RESPONSES = (_with(_USABLE_RECORDS) + "SELECT "
                        + ", ".join(_record_text(c) for c in FEED_COLUMNS)
                        + ", response_id, requested_at FROM recs")

API_SCHEMA_DRIFT = _with(_USABLE_RECORDS) + """
, fields AS (
  SELECT k AS key_name, json_type(json_extract(rec, '$."' || k || '"')) AS t
  FROM (SELECT rec, unnest(json_keys(rec)) AS k FROM recs WHERE json_type(rec) = 'OBJECT')),
seen AS (
  SELECT key_name, count(*) AS n_records,
         count(*) FILTER (WHERE t = 'NULL') AS n_null,
         count(*) FILTER (WHERE t = 'VARCHAR') AS n_string,
         count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
         count(*) FILTER (WHERE t = 'BOOLEAN') AS n_boolean,
         count(*) FILTER (WHERE t IN ('OBJECT', 'ARRAY')) AS n_object
  FROM fields GROUP BY key_name),
declared AS (SELECT unnest([""" + ", ".join(f"'{c}'" for c in FEED_COLUMNS) + """]) AS key_name)
SELECT coalesce(s.key_name, d.key_name) AS key_name, d.key_name IS NOT NULL AS declared,
       coalesce(n_records, 0) AS n_records, coalesce(n_null, 0) AS n_null,
       coalesce(n_string, 0) AS n_string, coalesce(n_number, 0) AS n_number,
       coalesce(n_boolean, 0) AS n_boolean, coalesce(n_object, 0) AS n_object
FROM seen s FULL OUTER JOIN declared d ON s.key_name = d.key_name"""

_CHANGE_COLUMNS = [c for c in STAGED_COLUMNS if c not in ("loan_id", "source_system")]
STAGING_COLUMN_CHANGES = _with(CONFORMED_CTE) + (
    ", o AS " + _LATEST.format(src="stg_loans_prev") + ", n AS " + _LATEST.format(src="staged")
    + ", j AS (SELECT " + ", ".join(f"o.{c} AS o_{c}, n.{c} AS n_{c}" for c in _CHANGE_COLUMNS)
    + " FROM o JOIN n ON o.loan_id = n.loan_id) "
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER"
                         f" (WHERE o_{c} IS DISTINCT FROM n_{c}) AS n_loans FROM j"
                         for c in _CHANGE_COLUMNS))


def _insert_only(prev_sql: str, src_sql: str, keys: tuple[str, ...]) -> str:
    match = " AND ".join(f"p.{k} IS NOT DISTINCT FROM s.{k}" for k in keys)
    return (f"SELECT * FROM ({prev_sql}) UNION ALL SELECT s.* FROM ({src_sql}) s"
            f" WHERE NOT EXISTS (SELECT 1 FROM ({prev_sql}) p WHERE {match})")


def _incremental_check_report() -> str:
    simple = (("dim_location", "location_sk", "address_state"),
              ("dim_purpose", "purpose_sk", "purpose"), ("dim_term", "term_sk", "term"),
              ("dim_verification", "verification_sk", "verification_status"))
    ctes = [CONFORMED_CTE, _INCREMENTAL_STAGING_CTE, _INCREMENT_CTES, _members_cte("members", "s"),
            "dim_customer AS (" + _customer_merge("dim_customer_prev", "members", True) + ")",
            "dim_creditgrade AS (" + _insert_only(_creditgrade_dim("stg_loans_prev", PRIOR_RUN_TS),
                                                 _creditgrade_dim("s", RUN_TS),
                                                 ("grade", "sub_grade")) + ")",
            "dim_loanstatus AS (" + _insert_only(_loanstatus_dim("stg_loans_prev", PRIOR_RUN_TS),
                                                _loanstatus_dim("s", RUN_TS), ("loan_status",)) + ")"]
    for table, sk, key in simple:
        ctes.append(f"{table} AS (" + _insert_only(_simple_dim(sk, key, "stg_loans_prev", PRIOR_RUN_TS),
                                                   _simple_dim(sk, key, "s", RUN_TS), (key,)) + ")")
    fact = (_KEYED_FACT.format(source="pfb")
            + " WHERE loan_id NOT IN (SELECT loan_id FROM inc WHERE loan_id IS NOT NULL)"
            + " UNION ALL " + _KEYED_FACT.format(source="(SELECT * FROM inc WHERE NOT is_deleted)"))
    ctes.append("fact_loan AS (" + fact + ")")
    return _with(*ctes) + _checks_select()


INCREMENTAL_CHECK_REPORT = _incremental_check_report()


# -- repairs -----------------------------------------------------------------------

REPAIR_CUSTOMER_HISTORY = """
SELECT md5(customer_id) AS customer_sk, customer_id, emp_title, emp_length, home_ownership, valid_from,
       lead(valid_from) OVER next AS valid_to, lead(valid_from) OVER next IS NULL AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY is_current DESC,
        emp_title DESC NULLS LAST, emp_length DESC NULLS LAST, home_ownership DESC NULLS LAST) AS rn
      FROM dim_customer_prev)
WHERE rn = 1
WINDOW next AS (PARTITION BY customer_id ORDER BY valid_from)"""

# A span starts where status or deletion differ from the observation before.
LOAN_STATUS_HISTORY = _with(CONFORMED_CTE) + """
, observed AS (SELECT * FROM (
  SELECT loan_id, loan_status, is_deleted, last_updated,
         row_number() OVER (PARTITION BY loan_id, last_updated ORDER BY (source_system = 'sqlserver') DESC,
                            is_deleted DESC, loan_status DESC NULLS LAST) AS rn
  FROM (SELECT loan_id, loan_status, is_deleted, last_updated, source_system FROM stg_loans_prev
        UNION ALL SELECT loan_id, loan_status, is_deleted, last_updated, source_system FROM staged)) WHERE rn = 1),
changes AS (SELECT * FROM (
  SELECT *, lag(loan_status) OVER t AS old_status, lag(is_deleted) OVER t AS old_deleted, row_number() OVER t AS k
  FROM observed WINDOW t AS (PARTITION BY loan_id ORDER BY last_updated NULLS FIRST))
  WHERE k = 1 OR loan_status IS DISTINCT FROM old_status OR is_deleted IS DISTINCT FROM old_deleted)
SELECT loan_id, loan_status, is_deleted, last_updated AS valid_from, lead(last_updated) OVER t AS valid_to,
       lead(k) OVER t IS NULL AS is_current
FROM changes WINDOW t AS (PARTITION BY loan_id ORDER BY last_updated NULLS FIRST)"""

_CATEGORIES = ("grade", "sub_grade", "purpose", "loan_status", "term", "verification_status", "address_state")


def _merge_category_spellings() -> str:
    ctes = [f"{c}_spelling AS (SELECT DISTINCT {c} AS text, first_value({c}) OVER ("
            f"PARTITION BY lower(trim({c}, ' ')) ORDER BY n DESC, {c}) AS standard"
            f" FROM (SELECT {c}, count(*) AS n FROM stg_loans_prev WHERE NOT is_deleted AND {c} IS NOT NULL GROUP BY {c}))"
            for c in _CATEGORIES]
    joins = " ".join(f"LEFT JOIN {c}_spelling ON {c}_spelling.text = l.{c}" for c in _CATEGORIES)
    replaced = ", ".join(f"{c}_spelling.standard AS {c}" for c in _CATEGORIES)
    source = (f"(SELECT l.* REPLACE ({replaced}) FROM stg_loans_prev l {joins} WHERE NOT l.is_deleted)")
    return _with(*ctes) + _KEYED_FACT.format(source=source)


MERGE_CATEGORY_SPELLINGS = _merge_category_spellings()

BACKFILL_SKIPPED_LOANS = FACT_LOAN_INCREMENTAL + " UNION ALL " + _KEYED_FACT.format(
    source="(SELECT * FROM staged WHERE NOT is_deleted AND loan_id NOT IN (SELECT loan_id FROM s WHERE loan_id IS NOT NULL))")

RETIRE_VANISHED_LOANS = _KEYED_FACT.format(source="stg_loans_prev") + """
WHERE NOT is_deleted AND (loan_id IN (SELECT CAST(id AS VARCHAR) FROM sqlsrv_loan_data)
  OR loan_id IN (SELECT CAST(id AS VARCHAR) FROM api_loan_data)
  OR (SELECT count(*) FROM sqlsrv_loan_data) = 0 OR (SELECT count(*) FROM api_loan_data) = 0)"""

FACT_LOAN_MONTH_REFRESH = _with(CONFORMED_CTE, _INCREMENTAL_STAGING_CTE, _INCREMENT_CTES) + """
, counts AS (
  SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_month, hit AS removed, 0 AS added, NOT hit AS kept
  FROM (SELECT *, coalesce(loan_id IN (SELECT loan_id FROM inc WHERE loan_id IS NOT NULL), false) AS hit FROM pfb)
  UNION ALL SELECT CAST(date_trunc('month', issue_date) AS DATE), false, 1, false FROM inc WHERE NOT is_deleted)
SELECT issue_month, count(*) FILTER (WHERE removed) AS n_removed, count(*) FILTER (WHERE added = 1) AS n_added,
       count(*) FILTER (WHERE kept OR added = 1) AS n_rows, bool_or(removed OR added = 1) AS rewritten
FROM counts GROUP BY issue_month"""


# The loan fact with each loan's newest endpoint record applied.
STREAM_LOAN_FACT = (
    _with("usable AS (SELECT response_id, requested_at, CAST(json_extract(body, '$.data') AS JSON[]) AS data"
          " FROM (SELECT * FROM api_responses WHERE http_status = 200 AND json_valid(body)"
          " AND json_type(body, '$.data') = 'ARRAY'))",
          "recs AS (SELECT response_id, requested_at, unnest(data) AS rec, unnest(range(len(data))) AS position FROM usable)",
          "texts AS (SELECT " + ", ".join(_record_text(c) for c in FEED_COLUMNS)
          + ", response_id, requested_at, position FROM recs)",
          "parsed AS (" + _conformed("texts", "api", _API_DATES, ", response_id, requested_at, position") + ")",
          "winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id"
          " ORDER BY requested_at DESC, response_id DESC, position DESC) AS rn FROM parsed"
          " WHERE NOT bad AND loan_id IS NOT NULL AND last_updated >"
          " (SELECT coalesce(max(last_updated), TIMESTAMP '1900-01-01') FROM stg_loans_prev)) WHERE rn = 1)")
    + _KEYED_FACT.format(source="stg_loans_prev WHERE NOT is_deleted AND loan_id NOT IN (SELECT loan_id FROM winners)")
    + " UNION ALL " + _KEYED_FACT.format(source="winners WHERE NOT is_deleted"))
