"""Byte-pair encoding and decoding of documents by forced-boundary splitting.

Two bytes that are neighbours in no token of the vocabulary can never be merged, so the place between them is a certain
cut. The fragments between cuts are encoded independently, a whole batch of them at once (see `bpe_merges`), and
concatenated. Of the `tokenizers` package only the file's normaliser and word pattern are used, once for each distinct
stretch of a batch, because they depend on its Unicode tables. Nothing is shuffled.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from scoreloom.llm.batches import to_list_array, iter_text_slices, append_columns
from scoreloom.llm.bpe_merges import Merges
from scoreloom.llm.texts import (
    Texts,
    counts_to_offsets,
    byte_lookup_table,
    to_string_array,
)

_SEGMENT_BATCH_SIZE = 20_000

# Byte-level vocabularies write these bytes as themselves, and the others as the characters from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {
    0x100 + place: byte
    for place, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# The last but one byte of the white space characters beyond ASCII.
_IN_MULTIBYTE_SPACE = byte_lookup_table(
    chr(code).encode()[-2] for code in range(0x80, 0x3001) if chr(code).isspace()
)


def encode_documents(
    docs: DataFrame, vocabulary_file: str, decoded: bool = False
) -> DataFrame:
    """For every row, `doc_id` and the token `ids` of its whole text; if asked, also the text they give as `decoded`.

    `vocabulary_file` is a byte-level BPE file of the `tokenizers` package; it is read where the job starts and travels
    with it. Special tokens in a text are recognised, and none are added. Null and empty texts have no ids, and of equal
    merges the leftmost comes first. Rows are independent, so repeated rows and null ids are encoded like any other.
    Other columns are ignored; no rows give no rows.
    """
    vocabulary = Vocabulary.load(vocabulary_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            done = 0
            for ids in vocabulary.encode(
                texts for _, texts in iter_text_slices([batch])
            ):
                rows = append_columns(
                    batch.slice(done, len(ids)).drop_columns("text"), ids=ids
                )
                yield (
                    append_columns(rows, decoded=vocabulary.decode(ids))
                    if decoded
                    else rows
                )
                done += len(ids)

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """`doc_id` and the `text` of each row's `ids`. Null and unknown ids are skipped; a null list counts as empty."""
    vocabulary = Vocabulary.load(vocabulary_file)

    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    known = F.filter(
        F.coalesce("ids", F.array()),
        lambda token: token.between(0, len(vocabulary.tokens) - 1),
    )
    return encoded.select("doc_id", F.arrow_udf(decode, "string")(known).alias("text"))


@dataclass(frozen=True)
class Vocabulary:
    """What a task needs to encode and decode."""

    normalizer: Normalizer | None
    word_pattern: PreTokenizer
    merges: Merges
    special_ids: dict[str, int]
    tokens: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        content = Path(path).read_text(encoding="utf-8")
        settings = json.loads(content)
        rules = Tokenizer.from_str(content)
        _check_supported(settings, rules)
        model = settings["model"]
        special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = Merges.of(model["vocab"], pairs, model.get("end_of_word_suffix") or "")

        # A file without a decoder decodes to its tokens as they are written, with spaces between them.
        as_bytes = settings["decoder"] is not None
        tokens = {
            number: (
                token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                if as_bytes
                else token.encode()
            )
            for token, number in model["vocab"].items()
        } | {number: token.encode() for token, number in special_ids.items()}
        table = pa.array(
            [tokens.get(number, b"") for number in range(max(tokens) + 1)], pa.binary()
        )
        return cls(
            rules.normalizer,
            rules.pre_tokenizer,
            merges,
            special_ids,
            table,
            b"" if as_bytes else b" ",
        )

    def encode(self, portions: Iterable[Texts]) -> Iterator[pa.ListArray]:
        """For each portion, the ids of each text. A stretch is encoded once, however often the portions hold it."""
        stretches = list(map(_split_segments, portions))
        coded = (
            pa.chunked_array(own.values for own in stretches).dictionary_encode().chunks
        )
        bounds = [own.offsets.to_numpy() for own in stretches]
        distinct = coded[-1].dictionary
        stretches.clear()
        known = pa.concat_arrays(
            self._encode_stretches(
                distinct.slice(start, _SEGMENT_BATCH_SIZE).to_pylist()
            )
            for start in range(0, len(distinct) + 1, _SEGMENT_BATCH_SIZE)
        )
        for chunk, own in zip(coded, bounds):
            yield _concat_token_ids(known.take(chunk.indices), own)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        tokens = to_list_array(
            self.tokens.take(ids.flatten()),
            counts_to_offsets(ids.value_lengths().to_numpy()),
        )
        joined = pc.binary_join(tokens, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_stretches(self, stretches: list[bytes]) -> pa.ListArray:
        specials = sorted(self.special_ids, key=len, reverse=True)
        around_specials = re.compile(
            f"({'|'.join(map(re.escape, specials)) or '(?!)'})"
        ).split
        normalise = (
            self.normalizer.normalize_str if self.normalizer is not None else str
        )
        words, pieces, bounds = {}, [], [0]
        for stretch in stretches:
            for part in around_specials(stretch.decode(errors="replace")):
                if part in self.special_ids:
                    pieces.append(specials.index(part))
                    continue
                for word, _ in self.word_pattern.pre_tokenize_str(normalise(part)):
                    pieces.append(words.setdefault(word, len(specials) + len(words)))
            bounds.append(len(pieces))
        special_ids = pa.array(
            [[self.special_ids[token]] for token in specials], pa.list_(pa.int32())
        )
        ids = pa.concat_arrays([special_ids, self.merges.encode(list(words))])
        return _concat_token_ids(ids.take(np.array(pieces, np.int64)), np.array(bounds))


def _split_segments(texts: Texts) -> pa.ListArray:
    """Each text cut before the spaces that follow a visible character, where the word pattern cuts as well."""
    data = texts.data
    text_ends = texts.offsets[1:] - 1
    spaces = np.flatnonzero(data == ord(" "))
    last = data[spaces - 1]
    cuts = np.zeros(len(data) + 1, bool)
    cuts[
        spaces[
            (last > ord(" ")) & ((last < 0x80) | ~_IN_MULTIBYTE_SPACE[data[spaces - 2]])
        ]
    ] = True
    cuts[texts.offsets] = True
    edges = np.flatnonzero(cuts)
    bare = to_string_array(
        np.delete(data, text_ends).tobytes(), edges - np.searchsorted(text_ends, edges)
    )
    return to_list_array(bare.cast(pa.binary()), np.searchsorted(edges, texts.offsets))


def _concat_token_ids(ids: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    return to_list_array(ids.values, ids.offsets.to_numpy()[bounds])


def _check_supported(settings: dict, rules: Tokenizer) -> None:
    def words(text: str) -> list[str]:
        normal = (
            text if rules.normalizer is None else rules.normalizer.normalize_str(text)
        )
        return [word for word, _ in rules.pre_tokenizer.pre_tokenize_str(normal)]

    model = settings["model"]
    probe = ["a", " b.", " 1", "  c", " \n"]
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in options)
        or "ByteLevel" not in json.dumps(settings["pre_tokenizer"])
        or (settings["decoder"] or {}).get("type", "ByteLevel") != "ByteLevel"
        or any(
            " " in token["content"] or any(token[flag] for flag in flags)
            for token in settings["added_tokens"]
        )
        or words("".join(probe))
        != [word for stretch in probe for word in words(stretch)]
    ):
        raise ValueError(
            "Only plain byte-level BPE files that start a new word at a space are supported."
        )
