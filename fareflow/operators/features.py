"""Model features: training pairs, category vocabularies and one-hot slot encoding.

A value's category is its text (see :func:`fareflow.functions.values.category_text`). A
vocabulary numbers, per tower, field after field, each field's distinct categories in
ascending order (numbers numerically, text by bytes, 'None' last) with consecutive ``idx``
from 0. An encoded row keeps only its active slots (the idx of each of its categories), so
features stay sparse however large the vocabulary grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.values import category_text, is_numeric
from fareflow.operators.joins import MAX_BROADCAST_ROWS, checked_broadcast
from fareflow.operators.numbering import number_rows
from fareflow.schemas import CANDIDATE_FIELDS, PREFERENCE_FIELDS, TICKET_FIELDS

USER_FIELDS: list[tuple[str, T.DataType]] = [(f, T.StringType()) for f in PREFERENCE_FIELDS]
TOWERS = {"user": USER_FIELDS, "ticket": TICKET_FIELDS}


def training_pairs(prefs: DataFrame, records: DataFrame) -> DataFrame:
    """Each preference row with each flown ticket of the same user (repeats pair each time).

    An equi-join on user_id: sort-merge at scale, with adaptive execution splitting a user
    whose rows are skewed; pairing never depends on row order.
    """
    ticket_cols = [n for n, _ in TICKET_FIELDS]
    return prefs.select("user_id", *PREFERENCE_FIELDS).join(records.select("user_id", *ticket_cols), "user_id")


def stringify_features(records: DataFrame) -> DataFrame:
    """Flown-ticket fields as model inputs: text, dates and booleans become category text
    ('None' for NULL); numbers stay numbers."""
    out = [F.col("user_id")]
    for name, dtype in TICKET_FIELDS:
        if is_numeric(dtype):
            out.append(F.col(name))
        else:
            out.append(category_text(F.col(name), dtype).alias(name))
    return records.select(*out)


def least_preferences(prefs: DataFrame) -> DataFrame:
    """One preference row per user: the least of their distinct rows, comparing the nine
    fields in order (bytes, NULL first). An aggregation, not a sort of each user's rows."""
    least = F.min(F.struct(*PREFERENCE_FIELDS)).alias("p")
    return prefs.groupBy("user_id").agg(least).select("user_id", *[F.col(f"p.{f}").alias(f) for f in PREFERENCE_FIELDS])


def categories(df: DataFrame, tower: str, keys: list[str] | None = None) -> DataFrame:
    """Unpivot a tower's fields into rows (keys..., tower, field, field_pos, value, num, is_none)."""
    keys = keys or []
    items = []
    for pos, (name, dtype) in enumerate(TOWERS[tower]):
        value = category_text(F.col(name), dtype)
        num = F.col(name).cast("double") if is_numeric(dtype) else F.lit(None).cast("double")
        items.append(
            F.struct(
                F.lit(name).alias("field"),
                F.lit(pos).alias("field_pos"),
                value.alias("value"),
                F.when(F.col(name).isNotNull(), num).alias("num"),
            )
        )
    return df.select(*keys, F.lit(tower).alias("tower"), F.explode(F.array(*items)).alias("c")).select(
        *keys,
        "tower",
        "c.field",
        "c.field_pos",
        "c.value",
        "c.num",
        (F.col("c.value") == "None").alias("is_none"),
    )


def category_order(prefix: list[str] | None = None) -> list[Column]:
    cols = [F.col(c).asc() for c in (prefix or [])]
    return cols + [
        F.col("tower").asc(),
        F.col("field_pos").asc(),
        F.col("is_none").asc(),
        F.col("num").asc_nulls_last(),
        F.col("value").asc(),
    ]


def most_frequent(cats: DataFrame, count: int) -> DataFrame:
    """The ``count`` most frequent categories of every field, ties by value."""
    counted = cats.groupBy(cats.columns).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("tower", "field").orderBy(F.desc("_n"), F.col("is_none"), F.col("num").asc_nulls_last(), F.col("value"))
    return counted.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= count).drop("_n", "_r")


def fit_vocabulary(user_rows: DataFrame, ticket_rows: DataFrame, max_categories: int | None = None) -> DataFrame:
    """The vocabulary of both towers over the given rows: (tower, field, value, idx).

    With ``max_categories`` each field keeps only so many categories, the most frequent ones; the
    others get no slot, like unseen ones.

    Distinct categories are numbered in vocabulary order without a global window (range
    partitions and per-partition offsets), then shifted so each tower starts at 0.
    """
    cats = (
        categories(user_rows, "user")
        .unionByName(categories(ticket_rows, "ticket"))
        .select("tower", "field", "field_pos", "value", "num", "is_none")
    )
    cats = cats.distinct() if max_categories is None else most_frequent(cats, max_categories)
    numbered = number_rows(cats, category_order(), "row_id")
    starts = numbered.groupBy("tower").agg(F.min("row_id").alias("start"))
    # Two rows, one per tower.
    return numbered.join(F.broadcast(starts), "tower").select(
        "tower", "field", "value", (F.col("row_id") - F.col("start")).cast("int").alias("idx")
    )


def training_vocabulary(prefs: DataFrame, records: DataFrame, max_categories: int | None = None) -> DataFrame:
    """The vocabulary over all training pairs, fitted on the two sides of the pairing:
    preference rows that pair with some flight, and flights that pair with some preference
    row. The categories are those of the pairs without materialising the pairs."""
    users = prefs.join(records.select("user_id").distinct(), "user_id", "left_semi")
    tickets = records.join(prefs.select("user_id").distinct(), "user_id", "left_semi")
    return fit_vocabulary(users, tickets, max_categories)


def one_hot_encode(df: DataFrame, tower: str, vocab: DataFrame, out: str, width: int | None = None) -> DataFrame:
    """Add the dense form of :func:`encode`: 1 for each active slot, else 0, with zeros up to ``width``.

    The width is that of the tower's vocabulary unless given; one too small for it is an error.
    """
    size = vocab.where(F.col("tower") == tower).count()
    width = size if width is None else width
    if size > width:
        raise ValueError(f"The {tower} vocabulary has {size} categories, which don't fit a width of {width}")
    slots = F.filter(F.sequence(F.lit(0), F.lit(width)), lambda slot: slot < width)
    return encode(df, tower, vocab, out).withColumn(out, F.transform(slots, lambda slot: F.array_contains(out, slot).cast("int")))


def field_sizes(table: DataFrame) -> dict[tuple[str, str], int]:
    """Rows per (tower, field) of a vocabulary-shaped table: a bounded list of counts."""
    return {(r["tower"], r["field"]): r["n"] for r in table.groupBy("tower", "field").agg(F.count(F.lit(1)).alias("n")).collect()}


# Separates a field name from a category in the key of a shared lookup side.
KEY_SEPARATOR = "\u0001"
# Parts into which a shuffled lookup deals out the rows whose value is missing.
MISSING_PARTS = 256


def _missing_parts(df: DataFrame, value: str, part: str, by: list[str] | None = None) -> DataFrame:
    """Number the parts of missing values as ``part``: each row's own by a hash of ``by``, else (in a lookup table) all of them."""
    missing, none = F.col(value) == "None", F.lit(0).cast("long")
    if by is not None:
        return df.withColumn(part, F.when(missing, F.pmod(F.xxhash64(*by), F.lit(MISSING_PARTS))).otherwise(none))
    parts = F.sequence(none, F.lit(MISSING_PARTS - 1).cast("long"))
    return df.withColumn(part, F.explode(F.when(missing, parts).otherwise(F.array(none))))


def lookup_fields(
    df: DataFrame,
    tower: str,
    table: DataFrame,
    payload: str,
    prefix: str,
    sizes: dict[tuple[str, str], int] | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
    only: list[str] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Attach, for every field of ``tower`` (or those in ``only``), the ``payload`` of the
    row's category in a (tower, field, value, payload) table; NULL when it is unknown.

    Each field is one equi-join. When the broadcastable fields fit the checked size
    together, they share one broadcast side keyed on field and category, which Spark builds
    and ships once and reuses for every field. A field too large for that is
    shuffle-joined on its own. Many rows may lack its value, such as the departure time of a trip with
    several legs, so these are dealt out in parts and no task gets them all.
    """
    sizes = sizes if sizes is not None else field_sizes(table)
    fields = [(pos, f) for pos, f in enumerate(TOWERS[tower]) if only is None or f[0] in only]
    small = [name for _, (name, _) in fields if sizes.get((tower, name), 0) <= max_rows]
    shared_ok = small and sum(sizes.get((tower, n), 0) for n in small) <= max_rows
    shared = table.where((F.col("tower") == tower) & F.col("field").isin(small)).select(
        F.concat(F.col("field"), F.lit(KEY_SEPARATOR), F.col("value")).alias("_key"), F.col(payload).alias("_payload")
    )
    out_cols = []
    for pos, (name, dtype) in fields:
        cat, val, out = f"_{prefix}_c{pos}", f"_{prefix}_v{pos}", f"{prefix}{pos}"
        if shared_ok and name in small:
            part = F.broadcast(shared.select(F.col("_key").alias(val), F.col("_payload").alias(out)))
            key = F.concat(F.lit(name), F.lit(KEY_SEPARATOR), category_text(F.col(name), dtype))
        else:
            part = table.where((F.col("tower") == tower) & (F.col("field") == name)).select(
                F.col("value").alias(val), F.col(payload).alias(out)
            )
            key = category_text(F.col(name), dtype)
            if name in small:
                part = F.broadcast(part)
            else:
                mine, theirs = f"_{prefix}_m{pos}", f"_{prefix}_t{pos}"
                df = _missing_parts(df.withColumn(cat, key), cat, mine, [n for n, _ in TOWERS[tower]])
                found = (F.col(cat) == F.col(val)) & (F.col(mine) == F.col(theirs))
                df = df.join(_missing_parts(part, val, theirs), found, "left").drop(cat, val, mine, theirs)
                out_cols.append(out)
                continue
        df = df.withColumn(cat, key).join(part, F.col(cat) == F.col(val), "left").drop(cat, val)
        out_cols.append(out)
    return df, out_cols


def active_slots(cols: list[str]) -> Column:
    """The found idx of a row's categories, ascending (unknown categories add nothing)."""
    return F.array_sort(F.array_compact(F.array(*[F.col(c) for c in cols])))


def encode(df: DataFrame, tower: str, vocab: DataFrame, out: str, sizes=None) -> DataFrame:
    """Add the active slot list of ``tower`` as column ``out``."""
    joined, cols = lookup_fields(df, tower, vocab, "idx", f"_{out}", sizes)
    return joined.withColumn(out, active_slots(cols)).drop(*cols)


def encode_training_pairs(prefs: DataFrame, records: DataFrame, vocab: DataFrame) -> DataFrame:
    """user_id, user_slots, ticket_slots for every training pair.

    Each side is encoded on its own rows (preference rows, flights) before the pairing join,
    so the lookups run once per row instead of once per pair.
    """
    sizes = field_sizes(vocab)
    users = encode(prefs.select("user_id", *PREFERENCE_FIELDS), "user", vocab, "user_slots", sizes)
    tickets = encode(records.select("user_id", *[n for n, _ in TICKET_FIELDS]), "ticket", vocab, "ticket_slots", sizes)
    return users.select("user_id", "user_slots").join(tickets.select("user_id", "ticket_slots"), "user_id")


def candidate_tickets(requests: DataFrame) -> DataFrame:
    """One row per candidate ticket of every distinct request, in list order (0-based pos),
    with the ticket fields cast to the flown-ticket types (text that does not cast is NULL).

    Copies of a retried request are dropped first; an empty list gives no rows.
    """
    t = F.col("t")
    date_text = t["departureDate"]
    return (
        requests.dropDuplicates(["request_id"])
        .select("request_id", "user_id", F.posexplode("candidate_tickets").alias("pos", "t"))
        .select(
            "request_id",
            "user_id",
            F.col("pos").cast("int").alias("pos"),
            F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), date_text.try_cast("date")).alias("flight_date"),
            t["startAirport"].alias("starting_airport"),
            t["destAirport"].alias("destination_airport"),
            t["travelDuration"].alias("travel_duration"),
            F.when(t["notStop"] == 1, F.lit(True)).when(t["notStop"] == 0, F.lit(False)).alias("is_non_stop"),
            t["totalFare"].alias("total_fare"),
            t["segmentDepartureTime"].try_cast("long").alias("segments_departure_time_epoch"),
            t["segmentArrivalTime"].try_cast("long").alias("segments_arrival_time_epoch"),
            t["segmentAircraftType"].alias("segments_aircraft_description"),
            t["segmentDistance"].try_cast("int").alias("segments_distance"),
            t["offerId"].alias("offerId"),
        )
    )


def candidate_preference_pairs(candidates: DataFrame, prefs: DataFrame) -> DataFrame:
    """Each candidate with its requester's least preference row (all NULL when the user is
    NULL or unknown; a missing user never borrows another user's row)."""
    least = checked_broadcast(least_preferences(prefs), bound=prefs)
    return candidates.join(least, "user_id", "left").select("request_id", "pos", "user_id", *PREFERENCE_FIELDS)


def encode_candidates(candidates: DataFrame, prefs: DataFrame, vocab: DataFrame) -> DataFrame:
    """request_id, pos, user_slots (NULL without a requester row), ticket_slots, against
    a stored training vocabulary; unseen categories get no slot."""
    sizes = field_sizes(vocab)
    users = encode(least_preferences(prefs), "user", vocab, "user_slots", sizes).select("user_id", "user_slots")
    tickets = encode(candidates, "ticket", vocab, "ticket_slots", sizes)
    return tickets.join(checked_broadcast(users, bound=prefs), "user_id", "left").select(
        "request_id", "pos", "user_slots", "ticket_slots"
    )


def request_vocabulary(candidates: DataFrame, prefs: DataFrame) -> DataFrame:
    """A vocabulary per request, fitted on its own candidates and requester, as a scorer
    that refits its encoders on every request would: (request_id, tower, field, value, idx).

    A request's categories are few (its candidates times ten fields), so numbering them with
    a window partitioned by request is bounded per group. The sort for it also brings equal
    categories together, so no table of all distinct ones is held in memory.
    """
    least = checked_broadcast(least_preferences(prefs), bound=prefs)
    requesters = candidates.select("request_id", "user_id").distinct().join(least, "user_id")
    cats = categories(candidates, "ticket", ["request_id"]).unionByName(categories(requesters, "user", ["request_id"]))
    w = Window.partitionBy("request_id", "tower").orderBy(
        F.col("field_pos"), F.col("is_none"), F.col("num").asc_nulls_last(), F.col("value")
    )
    ranked = cats.withColumn("idx", F.dense_rank().over(w) - 1).withColumn("before", F.lag("idx").over(w))
    return ranked.where(~F.col("idx").eqNullSafe(F.col("before"))).select("request_id", "tower", "field", "value", F.col("idx").cast("int").alias("idx"))


__all__ = ["CANDIDATE_FIELDS"]
