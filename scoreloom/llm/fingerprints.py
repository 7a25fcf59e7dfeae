"""Document fingerprints for paragraph-level change detection, using invertible Bloom lookup tables (Goodrich and
Mitzenmacher, 2011; Eppstein et al., 2011).

Each distinct paragraph's digest is inserted into one cell in each of three tables. A cell stores a count, the XOR of
its digests and the XOR of their checksums. Subtracting two sketches cancels the shared paragraphs, regardless of
document length. A cell left with a single digest is pure: its digest can be recovered and removed from its other cells,
which may make them pure too. If this peeling stalls, it is retried with tables four times as wide.

All logic uses built-in Spark expressions evaluated per row. Sketches are sparse, sorted arrays of cells, so the cost
scales with the number of paragraphs rather than the table width.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.frames import let, pack_other_columns

WIDTH = 8

_PADDING = " \t\v\f\r"
_TABLES = 3
_FIELDS = ("cell", "count", "digest", "checksum")
_GROWTH_BITS = 2
_RETRIES = 13
_PEELING_ROUNDS = 24


def paragraphs(text: Column) -> Column:
    """Split text into its non-blank lines, with surrounding whitespace trimmed."""

    def trim_line(line: Column) -> Column:
        # Spark scans the whole line when trimming a character set, so skip lines that have no padding.
        is_padded = reduce(or_, map(line.endswith, _PADDING), F.ascii(line) <= ord(" "))
        return F.when(is_padded, F.btrim(line, F.lit(_PADDING))).otherwise(line)

    return F.array_remove(
        F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), trim_line), ""
    )


def fingerprint_text(text: Column, width: int = WIDTH) -> Column:
    """Return a struct of the text's distinct paragraph `digests` and its `fingerprint` (the sketch's cells as JSON).

    A fingerprint has at most `3 * width` cells, enough to recover about `1.5 * width` differences by itself.
    """

    def with_fingerprint(digests: Column) -> Column:
        cells = F.transform(
            _build_sketch(digests, F.lit(width)),
            lambda cell: F.array(*[cell[name] for name in _FIELDS]),
        )
        return F.struct(digests.alias("digests"), F.to_json(cells).alias("fingerprint"))

    return let(
        F.array_distinct(F.transform(paragraphs(text), lambda line: F.xxhash64(line))),
        with_fingerprint,
    )


def reconcile(
    old_fingerprint: Column, new_fingerprint: Column, width: int = WIDTH
) -> Column:
    """Diff two fingerprints into a struct of the `removed` and `added` digests and whether recovery is `complete`."""

    def parse(fingerprint: Column) -> Column:
        rows = F.from_json(fingerprint, "array<array<long>>")
        return F.transform(
            rows, lambda row: _cell(*[row[i] for i in range(len(_FIELDS))])
        )

    return _peel(
        _subtract(parse(old_fingerprint), parse(new_fingerprint)),
        F.lit(width).cast("long"),
    )


def difference(old: Column, new: Column, width: int = WIDTH) -> Column:
    """Run `reconcile` on two `fingerprint_text` results, retrying with wider tables until the diff is complete.

    The struct also has the `width` that succeeded and `similarity`, the Jaccard similarity of the two versions'
    paragraph sets; it is 1 if both are empty.
    """

    def compute_diff(pair: Column) -> Column:
        old_digests = pair["old"]["digests"]
        new_digests = pair["new"]["digests"]
        widths = F.array(
            *[
                F.lit(width << _GROWTH_BITS * retry).cast("long")
                for retry in range(1, _RETRIES + 1)
            ]
        )
        # Skip widths with fewer cells than the difference in digest counts, since they cannot succeed.
        retry_widths = F.filter(
            widths,
            lambda size: size * _TABLES
            >= F.abs(F.size(old_digests) - F.size(new_digests)),
        )

        def retry(diff: Column, size: Column) -> Column:
            cells = _subtract(
                _build_sketch(old_digests, size), _build_sketch(new_digests, size)
            )
            return F.when(diff["complete"], diff).otherwise(_peel(cells, size))

        def with_similarity(diff: Column) -> Column:
            intersection_size = F.size(old_digests) - F.size(diff["removed"])
            union_size = F.size(old_digests) + F.size(diff["added"])
            return diff.withField(
                "similarity",
                F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0)),
            )

        initial_diff = reconcile(
            pair["old"]["fingerprint"], pair["new"]["fingerprint"], width
        )
        return F.aggregate(retry_widths, initial_diff, retry, with_similarity)

    return let(F.struct(old.alias("old"), new.alias("new")), compute_diff)


def compare_versions(
    df: DataFrame, versions: dict[str, str], text: str = "text", width: int = WIDTH
) -> DataFrame:
    """Add the `fingerprint` of the `text` column and a diff against each other version in the same row.

    `versions` maps each output struct column to the input column that holds a version. The struct has that version's
    `fingerprint` and the fields of `difference`. Null or blank text has no paragraphs; paragraph order and duplicates
    are ignored. Rows are processed independently, so ids and duplicate rows do not matter. Other columns pass through
    unless an output column has the same name, and empty input produces empty output.
    """
    fingerprinted = df.select(
        pack_other_columns(df, "fingerprint", *versions),
        F.transform(
            F.array(text, *versions.values()),
            lambda version: fingerprint_text(version, width),
        ).alias("all"),
    )
    base = F.col("all")[0]
    others = F.slice("all", 2, len(versions))

    def compare_to_base(other: Column) -> Column:
        return let(
            difference(base, other, width),
            lambda diff: diff.withField("fingerprint", other["fingerprint"]),
        )

    # Wrap the diffs in a generator so Spark evaluates them once, however many of their fields are read downstream.
    diffs = F.explode(F.array(F.transform(others, compare_to_base))).alias("outcomes")
    compared = fingerprinted.select(
        "row", base["fingerprint"].alias("fingerprint"), diffs
    )
    return compared.select(
        "row.*",
        "fingerprint",
        *[F.col("outcomes")[i].alias(name) for i, name in enumerate(versions)]
    )


def paragraphs_by_digest(text: Column, digests: Column) -> Column:
    """Return the paragraphs of `text` whose digest is in `digests`, to show a diff as readable text."""
    lines = paragraphs(text)
    return let(
        digests,
        lambda targets: F.filter(
            lines, lambda line: F.array_contains(targets, F.xxhash64(line))
        ),
    )


def _cell(*values: Column) -> Column:
    return F.struct(
        *[value.cast("long").alias(name) for name, value in zip(_FIELDS, values)]
    )


def _cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Return the cell entries that insert each digest into every table with the given `count`."""

    def to_entry(table: Column, digest: Column) -> Column:
        return _cell(
            table * width + F.pmod(F.xxhash64(table, digest), width),
            F.lit(count),
            digest,
            F.hash(digest),
        )

    tables = F.lit(list(range(_TABLES)))
    return F.flatten(
        F.transform(
            tables,
            lambda table: F.transform(digests, lambda digest: to_entry(table, digest)),
        )
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _sum_by_cell(_cell_entries(digests, 1, width))


def _subtract(old: Column, new: Column) -> Column:
    negated = F.transform(
        new,
        lambda cell: _cell(
            cell["cell"], -cell["count"], cell["digest"], cell["checksum"]
        ),
    )
    return _sum_by_cell(F.concat(old, negated))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and drop the cells that cancel out."""

    def build_sorted_keys(items: Column) -> Column:
        return F.sort_array(
            F.transform(items, lambda entry, i: F.shiftleft(entry["cell"], 32) + i)
        )

    cells = let(
        entries,
        lambda items: let(
            build_sorted_keys(items), lambda keys: _sum_sorted_runs(items, keys)
        ),
    )
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["checksum"] != 0),
    )


def _sum_sorted_runs(entries: Column, keys: Column) -> Column:
    """Sum each cell's entries. The sorted `keys` pack the cell (high 32 bits) and entry index (low 32 bits)."""

    def get_entry(rank: Column) -> Column:
        return F.get(entries, F.get(keys, rank).bitwiseAND(0xFFFFFFFF).cast("int"))

    def add_entry(acc: Column, rank: Column) -> Column:
        xor_fields = [
            acc[name].bitwiseXOR(get_entry(rank)[name])
            for name in ("digest", "checksum")
        ]
        return _cell(acc["cell"], acc["count"] + get_entry(rank)["count"], *xor_fields)

    def mark_run_start(key: Column, rank: Column) -> Column:
        return F.when(
            (rank == 0)
            | (F.shiftright(key.bitwiseXOR(F.get(keys, rank - 1)), 32) != 0),
            rank,
        )

    def sum_runs(starts: Column) -> Column:
        def sum_run(start: Column, run_index: Column) -> Column:
            last = F.coalesce(F.get(starts, run_index + 1), F.size(keys)) - 1
            run_total = F.aggregate(
                F.sequence(start + 1, last), get_entry(start), add_entry
            )
            return F.when(last == start, get_entry(start)).otherwise(run_total)

        return F.transform(starts, sum_run)

    return let(F.array_compact(F.transform(keys, mark_run_start)), sum_runs)


def _peel(cells: Column, width: Column) -> Column:
    """Decode a sketch by repeatedly removing the digests of pure cells, until none remain or the round limit is hit."""

    def build_state(
        rest: Column, removed: Column, added: Column, active: Column
    ) -> Column:
        return F.struct(
            rest.alias("left"),
            removed.alias("removed"),
            added.alias("added"),
            active.alias("goes_on"),
        )

    def get_pure_digests(rest: Column, count: int) -> Column:
        pure = F.filter(
            rest,
            lambda cell: (cell["count"] == count)
            & (F.hash(cell["digest"]) == cell["checksum"]),
        )
        return F.array_distinct(pure["digest"])

    def peel_round(acc: Column, _: Column) -> Column:
        def remove_digests(pure: Column) -> Column:
            rest = _sum_by_cell(
                F.concat(
                    acc["left"],
                    _cell_entries(pure[0], -1, width),
                    _cell_entries(pure[1], 1, width),
                )
            )
            progressed = F.size(pure[0]) + F.size(pure[1]) > 0
            return build_state(
                rest,
                F.concat(acc["removed"], pure[0]),
                F.concat(acc["added"], pure[1]),
                progressed,
            )

        pure = F.array(
            get_pure_digests(acc["left"], 1), get_pure_digests(acc["left"], -1)
        )
        return F.when(acc["goes_on"], let(pure, remove_digests)).otherwise(acc)

    def finish(acc: Column) -> Column:
        complete = (F.size(acc["left"]) == 0).alias("complete")
        return F.struct(
            acc["removed"].alias("removed"),
            acc["added"].alias("added"),
            complete,
            width.alias("width"),
        )

    empty = F.array().cast("array<long>")
    return F.aggregate(
        F.lit(list(range(_PEELING_ROUNDS))),
        build_state(cells, empty, empty, F.lit(True)),
        peel_round,
        finish,
    )
