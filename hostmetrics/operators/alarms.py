"""Threshold alarms: breaches, episodes, state continuation and notification texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.operators.latest import latest_per_key
from hostmetrics.operators.series import prior_max, with_previous

# Alarm types in their fixed order.
ALARM_TYPES = ["cpu", "ram", "disk", "processes"]
PAIR = ["account_id", "alarm_type"]
# What a message tells of the sample that opened an alarm.
READING = ["cpu_pct", "ram_mb", "ram_pct", "disk_mb", "disk_pct", "processes", "process_limit"]


def breach_conditions() -> list[tuple[str, Column]]:
    """(type, condition) per alarm type.  Percentages breach at 90.00; processes
    at 90% of a positive limit.  A NULL operand is no breach."""
    procs = (F.col("process_limit") > 0) & (F.col("processes").cast("long") * 10 >= F.col("process_limit").cast("long") * 9)
    return [
        ("cpu", F.col("cpu_pct") >= F.lit(90)),
        ("ram", F.col("ram_pct") >= F.lit(90)),
        ("disk", F.col("disk_pct") >= F.lit(90)),
        ("processes", procs),
    ]


def threshold_breaches(samples: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per sample and alarm type: ``account_id, ts, alarm_type, breach`` (never NULL)."""
    pairs = F.array(
        *[F.struct(F.lit(name).alias("alarm_type"), F.coalesce(cond, F.lit(False)).alias("breach")) for name, cond in breach_conditions()]
    )
    return samples.select("account_id", "ts", *(keep or []), F.inline(pairs))


def transitions(samples: DataFrame, open_pairs: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """Rows where a pair's state flips: ``action`` 'open' on a breach after a
    non-breach (or at the start), 'close' on the first non-breach after a breach.

    The previous sample is found once per sample row for all four types (a
    skew-safe bucketed lag), and only flips are expanded to (account, type)
    rows.  ``open_pairs`` (``account_id, alarm_type``) lists pairs that start
    open; every other pair starts closed.
    """
    flags = [F.coalesce(cond, F.lit(False)).alias("b_" + name) for name, cond in breach_conditions()]
    wide = samples.select("account_id", "ts", *(keep or []), *flags)
    linked = with_previous(wide, ["account_id"], ["ts"], ["b_" + n for n in ALARM_TYPES])
    if open_pairs is not None:
        starts = open_pairs.groupBy("account_id").agg(
            *[F.max(F.col("alarm_type") == n).alias("s_" + n) for n in ALARM_TYPES]
        )
        linked = linked.join(starts, "account_id", "left")
    else:
        linked = linked.select("*", *[F.lit(False).alias("s_" + n) for n in ALARM_TYPES])
    pairs = F.array(*[
        F.struct(
            F.lit(n).alias("alarm_type"),
            F.col("b_" + n).alias("breach"),
            F.coalesce(F.col("prev_b_" + n), F.col("s_" + n), F.lit(False)).alias("_before"),
        )
        for n in ALARM_TYPES
    ])
    flips = linked.select("account_id", "ts", *(keep or []), F.inline(pairs)).where(F.col("breach") != F.col("_before"))
    return flips.withColumn("action", F.when(F.col("breach"), F.lit("open")).otherwise(F.lit("close"))).drop("_before")


def episodes_from_transitions(events: DataFrame) -> DataFrame:
    """Pair each opening with the close that follows it; the last opening of a
    pair stays open (``closed_at`` NULL).  Events must alternate per pair."""
    ev = events.select(*PAIR, "ts", "action")
    linked = with_previous(ev, PAIR, ["ts"], ["ts", "action"])
    closed = linked.where((F.col("action") == "close") & (F.col("prev_action") == "open")).select(
        *PAIR, F.col("prev_ts").alias("opened_at"), F.col("ts").alias("closed_at")
    )
    last = latest_per_key(ev, PAIR, ["ts"], ["ts", "action"])
    still_open = last.where(F.col("action") == "open").select(
        *PAIR, F.col("ts").alias("opened_at"), F.lit(None).cast("timestamp").alias("closed_at")
    )
    return closed.unionByName(still_open)


def alarm_episodes(samples: DataFrame) -> DataFrame:
    """Alarm episodes rebuilt from a whole usage history, every pair starting closed."""
    return episodes_from_transitions(transitions(samples))


def notification_text() -> Column:
    """Chat message for an opening, from the opening sample plus ``server`` and ``login``."""
    head = {
        "cpu": "Wysokie użycie CPU",
        "ram": "Wysokie użycie RAM",
        "disk": "Kończy się miejsce na dysku",
        "processes": "Wysokie użycie procesów",
    }

    def s(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    lines = {
        "cpu": F.format_string("CPU: %s%%", s("cpu_pct")),
        "ram": F.format_string("RAM: %s MB (%s%%)", s("ram_mb"), s("ram_pct")),
        "disk": F.format_string("Dysk: %s MB (%s%%)", s("disk_mb"), s("disk_pct")),
        "processes": F.format_string("Procesy: %s/%s", s("processes"), s("process_limit")),
    }
    text = None
    for kind in ALARM_TYPES:
        body = F.concat_ws("\n", F.lit(head[kind]), F.concat(F.lit("Serwer: "), s("server")),
                           F.concat(F.lit("Login: "), s("login")), lines[kind])
        cond = F.col("alarm_type") == kind
        text = F.when(cond, body) if text is None else text.when(cond, body)
    return text


def with_text(openings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Openings that carry their ``READING``, with the message for each; those of unknown accounts are left out."""
    named = openings.join(accounts.select("account_id", "login", "server"), "account_id")
    return named.withColumn("text", notification_text())


def alarm_notifications(samples: DataFrame, accounts: DataFrame) -> DataFrame:
    """One message per alarm opening of a whole usage history, every pair starting closed."""
    openings = transitions(samples, keep=READING).where("action = 'open'").dropDuplicates([*PAIR, "ts"])
    return with_text(openings, accounts).select(*PAIR, F.col("ts").alias("opened_at"), "text")


def continue_alarms(alarms: DataFrame, samples: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Actions from newer samples, each pair starting in its stored state
    (open when it has an active alarm): ``account_id, alarm_type, action, at``."""
    open_pairs = alarms.where(F.col("active")).select(*PAIR)
    return transitions(samples, open_pairs, keep).select(*PAIR, "action", F.col("ts").alias("at"), *(keep or []))


def in_time_order(samples: DataFrame, newest: DataFrame, bucket: int = 1 << 20) -> DataFrame:
    """Samples later than all that arrived before them for their account, in order of ``seq``.

    ``newest`` has ``last_ts``, the time of the newest sample taken earlier, for accounts that have one.
    ``bucket`` is how many successive ``seq`` one task may sort for an account.
    """
    latest = prior_max(samples, ["account_id"], "seq", "ts", "_before", bucket).join(newest, "account_id", "left")
    before = F.greatest("_before", "last_ts")
    return latest.where(before.isNull() | (F.col("ts") > before)).drop("_before", "last_ts")


def alarm_changes(alarms: DataFrame, actions: DataFrame) -> DataFrame:
    """Rows of the alarms table that actions from ``continue_alarms`` change or add.

    The first close of a pair closes every active row of that pair (duplicate open rows close together).  Each
    opening adds a row whose id hashes the pair and its opening time; it is closed if a later action closes it.
    """
    first_close = actions.where(F.col("action") == "close").groupBy(*PAIR).agg(F.min("at").alias("_close_at"))
    closed = alarms.where("active").join(first_close, PAIR).select(
        "alarm_id", *PAIR, F.lit(False).alias("active"), "opened_at", F.col("_close_at").alias("closed_at")
    )
    # A leading close belongs to a stored alarm, so only openings start rows.
    new_rows = episodes_from_transitions(actions.select(*PAIR, F.col("at").alias("ts"), "action"))
    return closed.unionByName(
        new_rows.select(
            F.xxhash64(F.lit("alarm"), "account_id", "alarm_type", "opened_at").alias("alarm_id"),
            *PAIR, F.col("closed_at").isNull().alias("active"), "opened_at", "closed_at",
        )
    )


def newest_alarms(versions: DataFrame) -> DataFrame:
    """One row per alarm from a table that has a row for its opening and one for its closing."""
    others = [c for c in versions.columns if c != "alarm_id"]
    last = F.max_by(F.struct(*others), ~F.coalesce("active", F.lit(False))).alias("row")
    return versions.groupBy("alarm_id").agg(last).select("alarm_id", "row.*").select(versions.columns)
