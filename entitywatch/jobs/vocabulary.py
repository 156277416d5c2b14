"""Jobs that prepare a clean-up: properties to map to one vocabulary, and emails to repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entitywatch.jobs.common import raw_entities
from entitywatch.operators import vocabulary
from entitywatch.sources.tables import attribute_columns

_COLUMNS = [
    "name", "organization_address", "organization_industry", "organization_name", "organization_website", "person_email",
    "person_lastName", "user_email", "user_firstName", "user_jobTitle", "user_lastName", "user_notes", "user_phoneNumber",
]
_UNPIVOT = ", ".join(f'"{c}"' for c in _COLUMNS)

# Oracle: pairs of properties by their distinct values and by the rows that hold both.
VOCABULARY_MAPPING_CANDIDATES_SQL = f"""
with e as (select row_number() over () as n, * from entity_snapshots),
u as (unpivot (select n, snapshot_id, {_UNPIVOT} from e) on {_UNPIVOT} into name p value v),
h as (select * from u where v <> ''), d as (select distinct snapshot_id, p, v from h),
s as (select a.snapshot_id, a.p as a, b.p as b, count(*) as shared from d a join d b on a.snapshot_id = b.snapshot_id and a.v = b.v and a.p <> b.p group by all),
k as (select snapshot_id, p, count(*) as k from d group by all),
r as (select a.snapshot_id, a.p as a, b.p as b, count(*) as both_rows, count(*) filter (where a.v = b.v) as equal_rows
      from h a join h b on a.n = b.n and a.p <> b.p group by all)
select s.snapshot_id, s.a, s.b, k.k, s.shared, s.shared / k.k, coalesce(r.both_rows, 0), coalesce(r.equal_rows, 0)
from s join k on k.snapshot_id = s.snapshot_id and k.p = s.a left join r on r.snapshot_id = s.snapshot_id and r.a = s.a and r.b = s.b
"""

# Oracle: malformed emails with the one '.' or ' at ' before a known domain replaced.
REPAIR_INVALID_EMAILS_SQL = """
with e as (select snapshot_id, id, user_email as email from entity_snapshots where user_email <> ''),
d as (select distinct snapshot_id, lower(regexp_extract(email, '(?s)@([^@]*)$', 1)) as domain from e where contains(email, '@')),
b as (select snapshot_id, email, count(distinct id) as ids from e where not contains(email, '@') group by all),
i as (select *, unnest(generate_series(2, length(email))) as i from b),
c as (select snapshot_id, email, substr(email, 1, i - 1) as head, substr(email, i + 1) as tail from i where substr(email, i, 1) = '.' union all
      select snapshot_id, email, substr(email, 1, i - 1), substr(email, i + 4) from i where lower(substr(email, i, 4)) = ' at '),
r as (select c.snapshot_id, c.email, min(head || '@' || tail) as repaired from c join d on d.snapshot_id = c.snapshot_id and d.domain = lower(c.tail) and d.domain <> ''
      group by all having count(*) = 1)
select b.*, r.repaired from b left join r using (snapshot_id, email)
"""


def vocabulary_mapping_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of properties that hold the same values under two names, per snapshot."""
    raw = raw_entities(spark, tables_dir)
    return vocabulary.mapping_candidates(raw, attribute_columns(raw))


def repair_invalid_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed email of every snapshot with its one likely repair."""
    return vocabulary.email_repairs(raw_entities(spark, tables_dir))
