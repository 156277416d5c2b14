"""Jobs that profile attribute values and entity codes per snapshot.

Attributes are ``name`` and the property columns. "Latest" means the
greatest snapshot id with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitywatch.jobs.common import raw_entities
from entitywatch.operators import origins, profiles
from entitywatch.operators.cleaning import latest_snapshot_id, prepare_entities, rows_of_snapshot
from entitywatch.session import shared_dir
from entitywatch.sources.tables import SNAPSHOT_ID, attribute_columns

_ATTRS = ("name", "organization_address", "organization_industry", "organization_name", "organization_website",
          "person_email", "person_lastName", "user_email", "user_firstName", "user_jobTitle", "user_lastName",
          "user_notes", "user_phoneNumber")
_LONG = f"""v as (unpivot (select snapshot_id, id, {", ".join(_ATTRS)} from entity_snapshots)
      on {", ".join(_ATTRS)} into name property value value)"""
_CODES = """c as (select distinct snapshot_id, id, code,
             case when regexp_matches(code, '^[^#]*#[^:]*:') then regexp_extract(code, '^[^#]*#([^:]*):', 1) end as origin
      from (select snapshot_id, id,
                   unnest(string_split(replace(trim(coalesce(codes, '[]'), '[]'), '''', ''), ', ')) as code
            from entity_snapshots) where code <> '')"""
_LATEST = "(select max(snapshot_id) from entity_snapshots)"

# Oracle: values held by two or more distinct ids.
DUPLICATE_PROPERTY_VALUES_SQL = f"""
with {_LONG}
select snapshot_id, property, value, count(distinct id) as ids, count(*) as rows
from v group by all having count(distinct id) >= 2
"""

# Oracle: five most frequent values per snapshot and property.
TOP_PROPERTY_VALUES_SQL = f"""
with {_LONG},
c as (select snapshot_id, property, value, count(*) as n from v group by snapshot_id, property, value),
tc as (select *, sum(n) over (partition by snapshot_id, property) as total from c),
r as (select *, row_number() over (partition by snapshot_id, property order by n desc, value asc) as rk from tc)
select snapshot_id, property, rk::int, value, n, n / total from r where rk <= 5
"""

# Oracle: length profile in code points.
VALUE_LENGTH_PROFILE_SQL = f"""
with {_LONG}
select snapshot_id, property, min(length(value))::int, max(length(value))::int, avg(length(value))
from v group by all
"""

# Oracle: the most frequent value's share of all rows of the snapshot.
PLACEHOLDER_SHARE_SQL = f"""
with {_LONG},
c as (select snapshot_id, property, value, count(*) as n from v group by all),
r as (select *, row_number() over (partition by snapshot_id, property order by n desc, value asc) as rk from c),
t as (select snapshot_id, count(*) as total from entity_snapshots group by all)
select snapshot_id, property, value, n, n / total from r join t using (snapshot_id) where rk = 1
"""

# Oracle: contacts per email domain.
EMAIL_DOMAIN_COUNTS_SQL = """
select snapshot_id,
       case when contains(user_email, '@') then lower(split_part(user_email, '@', -1)) else '(none)' end as domain,
       count(*), count(distinct user_email), count(distinct id)
from entity_snapshots where user_email is not null group by all
"""

# Oracle: lifecycle of the invalid-email tag per id.
INVALID_EMAIL_LIFECYCLE_SQL = f"""
with p as (select snapshot_id, id, user_email,
                  list_contains(string_split(replace(trim(coalesce(tags, '[]'), '[]'), '''', ''), ', '), 'T:Invalid Email') as tagged
           from entity_snapshots),
s as (select snapshot_id, id, bool_or(tagged) as tagged, max(user_email) as email from p group by all)
select id, min(snapshot_id) filter (where tagged), max(snapshot_id) filter (where tagged),
       count(*) filter (where tagged),
       coalesce(bool_or(snapshot_id = {_LATEST}), false),
       coalesce(bool_or(snapshot_id = {_LATEST} and tagged), false),
       max(email) filter (where snapshot_id = {_LATEST})
from s group by id having count(*) filter (where tagged) > 0
"""

# Oracle: distinct origins named by codes, with their distinct codes.
DIM_ORIGINS_SQL = f"""
with {_CODES}
select origin, count(distinct code) from c where origin is not null group by all
"""

# Oracle: ids and codes per snapshot and origin.
ORIGIN_COUNTS_SQL = f"""
with {_CODES}
select snapshot_id, origin, count(distinct id), count(distinct code) from c where origin is not null group by all
"""

# Oracle: latest ids known to two or more origins.
MULTI_ORIGIN_ENTITIES_SQL = f"""
with {_CODES}
select id, list_sort(list(distinct origin)) from c
where origin is not null and snapshot_id = {_LATEST} group by id having count(distinct origin) >= 2
"""

# Oracle: latest codes carried by two or more ids.
SHARED_CODES_SQL = f"""
with {_CODES}
select code, list_sort(list(distinct id)) from c where snapshot_id = {_LATEST}
group by code having count(distinct id) >= 2
"""


def _long(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    raw = raw_entities(spark, tables_dir)
    return profiles.long_values(raw, attribute_columns(raw), *keep)


def _latest_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_entities(spark, tables_dir)
    return rows_of_snapshot(raw, latest_snapshot_id(raw))


def duplicate_property_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property values shared by more than one entity in a snapshot, such as placeholder emails."""
    return profiles.shared_values(_long(spark, tables_dir, "id"))


def top_property_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent values of each property in each snapshot, with their shares."""
    return profiles.top_values(_long(spark, tables_dir), 5)


def value_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length profile of every property's values per snapshot."""
    return profiles.length_profile(_long(spark, tables_dir))


def placeholder_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and property: the most frequent value and its share of all the snapshot's rows."""
    raw = raw_entities(spark, tables_dir)
    rows = raw.groupBy(SNAPSHOT_ID).agg(F.count(F.lit(1)).alias("__rows"))
    return profiles.most_frequent_value(profiles.long_values(raw, attribute_columns(raw)), rows)


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts per email domain in every snapshot; placeholder and malformed addresses stay visible."""
    return profiles.email_domain_counts(raw_entities(spark, tables_dir))


def invalid_email_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity ever tagged for an invalid email: when the tag appeared and cleared, and its email now."""
    raw = raw_entities(spark, tables_dir)
    entities = prepare_entities(raw)
    return profiles.tag_lifecycle(entities, "T:Invalid Email", latest_snapshot_id(raw))


def duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current entities of one type whose names match ignoring case, white space and Unicode form."""
    return profiles.duplicate_names(prepare_entities(_latest_raw(spark, tables_dir)))


def dim_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin dimension: the distinct source systems named in entity codes over all snapshots."""
    return origins.dim_origins(raw_entities(spark, tables_dir))


def origin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities and codes each source system contributes in every snapshot."""
    return origins.origin_counts(raw_entities(spark, tables_dir))


def multi_origin_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current entities known to more than one source system."""
    return origins.multi_origin_entities(_latest_raw(spark, tables_dir))


def shared_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that several distinct current entities carry: duplicate candidates across sources."""
    return origins.shared_codes(_latest_raw(spark, tables_dir))


def duplicate_entity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current entities grouped into clusters linked directly or through chains of shared codes."""
    shared_dir(spark)
    return origins.duplicate_clusters(_latest_raw(spark, tables_dir))


# Oracle: ids and codes per snapshot, entity type and origin.
ORIGINS_BY_TYPE_SQL = """
with c as (select distinct snapshot_id, id, entityType, code,
             case when regexp_matches(code, '^[^#]*#[^:]*:') then regexp_extract(code, '^[^#]*#([^:]*):', 1) end as origin
      from (select snapshot_id, id, entityType,
                   unnest(string_split(replace(trim(coalesce(codes, '[]'), '[]'), '''', ''), ', ')) as code
            from entity_snapshots) where code <> '')
select snapshot_id, entityType, origin, count(distinct id), count(distinct code)
from c where origin is not null group by all
"""


def origins_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which source systems feed which entity types: distinct ids and codes per snapshot, type and origin."""
    return origins.origins_by_type(raw_entities(spark, tables_dir))
