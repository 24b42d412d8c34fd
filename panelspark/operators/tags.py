"""Theme tags of securities: defaults from industry, change history, leading
tags of a pool, and fuzzy matching of free-text aliases to the catalogue.

Tags are kept long, one row per (security, tag), with the time a tag was
set and its sequence; the active tag is a flag, not a map, so merging
changes never collides on keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Position cuts of leader tiers: positions below 1 are tier 1, below 2
#: tier 2, below 4 tier 3, below 6 tier 4, below 8 tier 5, the rest tier 6.
TIER_CUTS = [1, 2, 4, 6, 8]


def tag_text(c: Column) -> Column:
    """Catalogue form of a tag: trimmed, lower case, 'other' when empty."""
    t = F.lower(F.trim(c))
    return F.when(t.isNull() | (t == ""), F.lit("other")).otherwise(t)


def industry_tags(master: DataFrame) -> DataFrame:
    """Default main tag per security from its industry."""
    return master.select("sec_code", tag_text(F.col("industry")).alias("tag"))


def tier(position: Column) -> Column:
    out = F.lit(len(TIER_CUTS) + 1)
    for i, cut in reversed(list(enumerate(TIER_CUTS))):
        out = F.when(position < cut, F.lit(i + 1)).otherwise(out)
    return out


def tag_leaders(pool: DataFrame, tags: DataFrame, leaders: int = 5) -> DataFrame:
    """Per pool date and tag: turnover, size, members and 0-based position
    (by turnover, then size, then tag). The first ``leaders`` tags lead;
    streak counts the consecutive pool dates a tag has led; tier groups
    positions at the cuts 1, 2, 4, 6, 8.

    ``pool`` has pool_date, sec_code, amount, size (one row per member).
    Pool dates are numbered over their distinct set, a list bounded by the
    calendar."""
    members = pool.join(tags, "sec_code", "left").withColumn("tag", F.coalesce("tag", F.lit("other")))
    per_tag = members.groupBy("pool_date", "tag").agg(
        F.sum("amount").alias("turnover"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("members")
    )
    pos = F.row_number().over(Window.partitionBy("pool_date").orderBy(F.desc("turnover"), F.desc("size"), "tag")) - 1
    ranked = per_tag.withColumn("position", pos.cast("int"))
    dates = pool.select("pool_date").distinct().withColumn("pool_no", F.row_number().over(Window.orderBy("pool_date")))
    ranked = ranked.join(F.broadcast(dates), "pool_date").withColumn("leader", F.col("position") < leaders)
    lead_rows = ranked.where("leader")
    run = F.col("pool_no") - F.row_number().over(Window.partitionBy("tag").orderBy("pool_no"))
    lead_rows = lead_rows.withColumn("run", run)
    streak = F.row_number().over(Window.partitionBy("tag", "run").orderBy("pool_no"))
    lead_rows = lead_rows.select("pool_date", "tag", streak.cast("int").alias("streak"))
    return ranked.join(lead_rows, ["pool_date", "tag"], "left").select(
        "pool_date", "tag", "turnover", "size", "members", "position", "leader",
        F.coalesce("streak", F.lit(0)).alias("streak"), tier(F.col("position")).alias("tier"),
    )


def apply_tag_changes(current: DataFrame, changes: DataFrame, keep_current: bool = False) -> DataFrame:
    """Apply a batch of tag changes. History accumulates: every tag a
    security ever had stays, with the time it was first set and its
    sequence number. The latest change becomes active unless
    ``keep_current``, in which case a security that already had a tag keeps
    its active one. Both inputs have sec_code, tag, set_at, set_by_user."""
    hist = current.withColumn("_cur", F.lit(True)).unionByName(changes.withColumn("_cur", F.lit(False)))
    per_tag = hist.groupBy("sec_code", "tag").agg(
        F.min("set_at").alias("first_set"), F.max("set_at").alias("last_set"),
        F.max("set_by_user").alias("set_by_user"),
    )
    seq = F.row_number().over(Window.partitionBy("sec_code").orderBy("first_set", "tag"))
    latest_change = changes.groupBy("sec_code").agg(F.max_by("tag", F.struct("set_at", "tag")).alias("latest_tag"))
    active_now = current.groupBy("sec_code").agg(F.max_by("tag", F.struct("set_at", "tag")).alias("current_tag"))
    chosen = latest_change.join(active_now, "sec_code", "full").select(
        "sec_code",
        (F.coalesce("current_tag", "latest_tag") if keep_current else F.coalesce("latest_tag", "current_tag")).alias("active_tag"),
    )
    return per_tag.join(chosen, "sec_code", "left").select(
        "sec_code", "tag", "first_set", "last_set", seq.cast("int").alias("seq"),
        (F.col("tag") == F.col("active_tag")).alias("active"), "set_by_user",
    )


def replay_tag_events(start: DataFrame, events: DataFrame, main_of_sub: dict[str, str], deleted: str) -> DataFrame:
    """Every security's tags after a series of changes.

    ``start`` has ``sec_code, main_tag``; ``events`` has ``sec_code, kind`` (main
    or sub), ``tag`` and a sortable ``at``. A main tag becomes active and joins
    the end of ``main_tags`` unless it is there; a sub tag becomes the active
    one. Then active sub tags listed in ``main_of_sub`` apply their main tag,
    and ``deleted`` leaves every list; where it was active, the first tag left
    takes over. A security's events are summed up by tag, never held as a whole.
    """
    initial = start.select("sec_code", "main_tag", F.lit(0).alias("phase"), F.lit(None).cast(events.schema["at"].dataType).alias("at"))
    changes = events.join(start.select("sec_code"), "sec_code", "left_semi")
    subs = changes.where("kind = 'sub'").groupBy("sec_code").agg(F.max_by("tag", F.struct("at", "tag")).alias("sub_tag"))
    parent = F.coalesce(*(F.when(F.col("sub_tag") == sub, F.lit(main)) for sub, main in main_of_sub.items()), F.lit(None).cast("string"))
    derived = subs.select("sec_code", parent.alias("main_tag"), F.lit(2).alias("phase"), F.lit(None).cast(events.schema["at"].dataType).alias("at")).where("main_tag is not null")
    applied = initial.unionByName(changes.where("kind = 'main'").select("sec_code", F.col("tag").alias("main_tag"), F.lit(1).alias("phase"), "at")).unionByName(derived)
    when = F.struct("phase", "at")
    tags = applied.groupBy("sec_code", "main_tag").agg(F.min(when).alias("first"), F.max(when).alias("last"))
    lists = tags.groupBy("sec_code").agg(F.max_by("main_tag", "last").alias("active"), F.sort_array(F.collect_list(F.struct("first", "main_tag"))).alias("held"))
    left = F.filter(F.transform("held", lambda h: h["main_tag"]), lambda t: t != deleted)
    return lists.join(subs, "sec_code", "left").select(
        "sec_code", F.when(F.col("active") == deleted, F.get(left, F.lit(0))).otherwise(F.col("active")).alias("main_tag"), "sub_tag", left.alias("main_tags"))


def fuzzy_match(aliases: DataFrame, catalogue: DataFrame, min_shared: int = 2) -> DataFrame:
    """Match each alias to the catalogue tag sharing the most distinct
    characters (ties by tag), at least ``min_shared`` (2 or more); other aliases become
    new tags named after themselves.

    Each side is indexed by the pairs of its distinct characters, so only
    strings that share two or more ever meet. Aliases have column ``alias``, the
    catalogue ``tag``."""
    def pairs(df: DataFrame, col: str) -> DataFrame:
        letters = F.array_sort(F.filter(F.array_distinct(F.split(F.lower(F.col(col)), "")), lambda c: F.trim(c) != ""))
        both = F.flatten(F.transform("letters", lambda c, i: F.transform(F.slice("letters", i + 2, F.size("letters")), lambda d: F.concat(c, d))))
        return df.select(col).distinct().withColumn("letters", letters).select(col, F.col("letters").alias(f"{col}_letters"), F.explode(both).alias("pair"))

    met = pairs(aliases, "alias").join(pairs(catalogue, "tag"), "pair").groupBy("alias", "tag").agg(
        F.first("alias_letters").alias("a"), F.first("tag_letters").alias("b"))
    shared = met.select("alias", "tag", F.size(F.array_intersect("a", "b")).cast("bigint").alias("shared"))
    best = shared.withColumn(
        "r", F.row_number().over(Window.partitionBy("alias").orderBy(F.desc("shared"), "tag"))
    ).where((F.col("r") == 1) & (F.col("shared") >= min_shared))
    out = aliases.select("alias").distinct().join(best.select("alias", "tag", "shared"), "alias", "left")
    return out.select(
        "alias", F.coalesce("tag", F.col("alias")).alias("tag"), F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"),
        F.col("tag").isNull().alias("is_new"),
    )


def tag_by_industry(master: DataFrame, current: DataFrame | None = None, industry_to_main: DataFrame | None = None,
                    force: bool = False) -> DataFrame:
    """Default main tag per security: its industry mapped through
    ``industry_to_main`` (industry, main_tag), or the industry itself when
    no mapping is given, else 'other'. Securities with an active tag in
    ``current`` keep it unless ``force``. Returns sec_code, tag."""
    m = master.select("sec_code", tag_text(F.col("industry")).alias("industry"))
    if industry_to_main is not None:
        mapping = industry_to_main.select(tag_text(F.col("industry")).alias("industry"), tag_text(F.col("main_tag")).alias("main"))
        m = m.join(mapping, "industry", "left").select("sec_code", F.coalesce("main", F.lit("other")).alias("tag"))
    else:
        m = m.select("sec_code", F.col("industry").alias("tag"))
    if current is None or force:
        return m
    kept = current.where("active").select("sec_code", "tag")
    return kept.unionByName(m.join(kept.select("sec_code"), "sec_code", "left_anti"))


def delete_tag(tags: DataFrame, tag: str) -> DataFrame:
    """Remove ``tag`` everywhere. A security whose active tag it was falls
    back to its oldest remaining tag (lowest seq), or to a new 'other' tag
    when none remains. ``tags`` is the long table of ``apply_tag_changes``."""
    gone = tags.where(F.col("tag") == tag)
    rest = tags.where(F.col("tag") != tag)
    lost = gone.where("active").select("sec_code").distinct()
    oldest = rest.groupBy("sec_code").agg(F.min_by("tag", "seq").alias("_fallback"))
    fallback = lost.join(oldest, "sec_code", "left")
    fixed = rest.join(fallback, "sec_code", "left").withColumn(
        "active", F.when(F.col("_fallback").isNotNull(), F.col("tag") == F.col("_fallback")).otherwise(F.col("active"))
    ).drop("_fallback")
    orphans = fallback.where(F.col("_fallback").isNull()).select(
        "sec_code", F.lit("other").alias("tag"), F.lit(None).cast("timestamp").alias("first_set"),
        F.lit(None).cast("timestamp").alias("last_set"), F.lit(1).alias("seq"), F.lit(True).alias("active"),
        F.lit(False).alias("set_by_user"),
    )
    return fixed.unionByName(orphans, allowMissingColumns=True)


def pool_merge(pools: DataFrame, members: DataFrame | None, pool: str, pool_date, mode: str = "overwrite") -> DataFrame:
    """Update a table of dated pools (pool, pool_date, sec_code): ``overwrite``
    replaces that pool's members on that date, ``append`` adds members not
    there yet, ``delete`` removes the pool on every date."""
    this = (F.col("pool") == pool) & (F.col("pool_date") == F.lit(pool_date))
    if mode == "delete":
        return pools.where(F.col("pool") != pool)
    new = members.select(F.lit(pool).alias("pool"), F.lit(pool_date).cast("date").alias("pool_date"), "sec_code")
    if mode == "overwrite":
        return pools.where(~this).unionByName(new.distinct())
    if mode == "append":
        return pools.unionByName(new).distinct()
    raise ValueError(f"unknown mode {mode!r}")


def group_breadth(flags: DataFrame, groups: DataFrame, group_col: str = "tag") -> DataFrame:
    """Per day and group: members, risers, fallers (flat counts as down),
    limit-up and limit-down counts, turnover and mean change, ordered by
    turnover. ``flags`` is the output of ``limit_flags``; ``groups`` maps
    sec_code to ``group_col`` (securities without one count as 'other')."""
    df = flags.join(groups.select("sec_code", group_col), "sec_code", "left").withColumn(
        group_col, F.coalesce(F.col(group_col), F.lit("other"))
    )
    agg = df.groupBy("trade_date", group_col).agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("change") > 0).alias("up"),
        F.count_if(F.col("change") <= 0).alias("down"),
        F.count_if("is_limit_up").alias("limit_up"),
        F.count_if("is_limit_down").alias("limit_down"),
        F.sum("amount").alias("turnover"),
        F.avg("change").alias("mean_change"),
    )
    pos = F.row_number().over(Window.partitionBy("trade_date").orderBy(F.desc("turnover"), F.desc("members"), group_col)) - 1
    return agg.withColumn("position", pos.cast("int"))


def tag_by_concept(concepts: DataFrame, relation: DataFrame, current_main: DataFrame | None = None) -> DataFrame:
    """Sub and main tags from concepts. ``concepts`` has sec_code, concept;
    ``relation`` maps sub_tag to main_tag. Known concepts become sub tags;
    a security's main tag becomes the main tag of its first known concept
    (alphabetically) unless that maps to 'other' or ``current_main`` (sec_code,
    tag, set_by_user) holds a tag the user set. Returns sec_code, kind
    ('sub' or 'main'), tag."""
    rel = relation.select(tag_text(F.col("sub_tag")).alias("tag"), tag_text(F.col("main_tag")).alias("main"))
    known = concepts.select("sec_code", tag_text(F.col("concept")).alias("tag")).join(rel, "tag").distinct()
    subs = known.select("sec_code", F.lit("sub").alias("kind"), "tag")
    first = known.where(F.col("main") != "other").groupBy("sec_code").agg(F.min_by("main", "tag").alias("tag"))
    if current_main is not None:
        kept = current_main.where("set_by_user").select("sec_code")
        first = first.join(kept, "sec_code", "left_anti")
    return subs.unionByName(first.select("sec_code", F.lit("main").alias("kind"), "tag"))


def tag_remap(relation: DataFrame, main_tag: str, children: list[str]) -> DataFrame:
    """Make ``children`` the sub tags of ``main_tag``: they move under it,
    and its former children not listed go to 'other'. ``relation`` maps
    sub_tag to main_tag."""
    kids = [c.strip().lower() for c in children]
    sub = F.col("sub_tag")
    moved = F.when(sub.isin(kids), F.lit(main_tag)).when(F.col("main_tag") == main_tag, F.lit("other")).otherwise(F.col("main_tag"))
    known = relation.select("sub_tag", moved.alias("main_tag"))
    new = relation.sparkSession.createDataFrame([(k, main_tag) for k in kids], "sub_tag string, main_tag string")
    return known.unionByName(new.join(relation.select("sub_tag"), "sub_tag", "left_anti"))


def main_from_sub(active_sub: DataFrame, relation: DataFrame) -> DataFrame:
    """Re-derive each security's main tag from its active sub tag
    (sec_code, tag) through ``relation``; unknown sub tags give 'other'."""
    rel = relation.select(F.col("sub_tag").alias("tag"), "main_tag")
    return active_sub.join(rel, "tag", "left").select("sec_code", F.coalesce("main_tag", F.lit("other")).alias("tag"))


def tag_options(tags: DataFrame, catalogue: DataFrame, sec_code: str) -> DataFrame:
    """Tag choices for one security: its own tags first (by seq), then the
    rest of the catalogue by name, numbered by ``option``."""
    own = tags.where(F.col("sec_code") == sec_code).select("tag", F.lit(0).alias("_g"), F.col("seq").cast("double").alias("_o"))
    rest = catalogue.select("tag").distinct().join(own.select("tag"), "tag", "left_anti").select(
        "tag", F.lit(1).alias("_g"), F.lit(None).cast("double").alias("_o")
    )
    both = own.unionByName(rest)
    n = F.row_number().over(Window.orderBy("_g", "_o", "tag"))
    return both.select(F.lit(sec_code).alias("sec_code"), "tag", n.alias("option"))
