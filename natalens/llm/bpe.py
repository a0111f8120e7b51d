"""Byte-pair encoding and decoding with a pretrained vocabulary in the ``tokenizer.json`` format.

Each task splits its texts into roughly word-sized fragments, encodes each distinct fragment once (see ``merge_tree``)
and gathers the ids with Arrow. No shuffle is needed. Only Unicode normalization and pre-tokenization are delegated to
the ``tokenizers`` library, because they must use its Unicode tables to produce matching ids.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Iterator, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from natalens.llm.arrays import list_array, lengths_to_offsets, segment_sums
from natalens.llm.merge_tree import MergeTable, merge_words
from natalens.llm.texts import Texts, iter_chunks

_CHUNK_BYTES = 2 * 2**20
_DECODE_BATCH_ROWS = 512
_MAX_CACHE_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 130

# Normalizer and pre-tokenizer configurations for which splitting a text into fragments preserves its token ids.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_WORD_LEVEL = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with an optional end-of-word suffix."""

    tokens: list[str]
    merges: MergeTable
    special_ids: dict[str, int]
    word_end: str
    decodes_bytes: bool
    splitter_json: str

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``). Executors do not need access to it."""
        spec = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = model["vocab"] | special_ids
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            tokens=[
                id_to_token.get(token_id, "")
                for token_id in range(max(id_to_token) + 1)
            ],
            merges=MergeTable.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            special_ids=special_ids,
            word_end=model["end_of_word_suffix"] or "",
            decodes_bytes=spec["decoder"] is not None,
            splitter_json=json.dumps(
                spec
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            ),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and ``token_ids``, matching the ``tokenizers`` library.

    With ``round_trip``, the same Python worker also adds ``decoded``, which uses far less memory than a second worker
    running ``decode``. No special tokens are added, but any that appear literally in the text map to their ids.

    Null and empty texts produce no tokens. Rows are encoded independently, regardless of ``doc_id``. Other columns are
    ignored, and empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES)
        ):
            encoded = pa.record_batch(
                {"doc_id": rows["doc_id"], "token_ids": encoder.encode(rows["text"])}
            )
            yield (
                encoded.append_column("decoded", decoder.decode(encoded["token_ids"]))
                if round_trip
                else encoded
            )
        # The Python worker is reused, so release this task's pooled memory for the executor's later stages.
        del encoder, decoder
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``. Special tokens are kept, and null ids decode to null.

    A vocabulary with a byte-level decoder reconstructs the text. Otherwise, tokens are joined with spaces.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_ROWS):
                yield decoder.decode(ids[start : start + _DECODE_BATCH_ROWS])

    return encoded.withColumn("decoded", decode_batches("token_ids"))


class Encoder:
    """Encodes batches of texts, keeping the token ids of recent fragments in a size-limited cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        tokenizer = Tokenizer.from_str(vocabulary.splitter_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        # Words use one placeholder character per byte. Each special token is a word of one extra placeholder character.
        vocab = {token: token_id for token_id, token in enumerate(vocabulary.tokens)}
        symbols = {
            char: (vocab[char], vocab[char + vocabulary.word_end])
            for char in _byte_alphabet()
        }
        self._stand_ins = {
            token: chr(ord(max(symbols)) + 1 + i)
            for i, token in enumerate(vocabulary.special_ids)
        }
        symbols |= {
            char: (vocab[token], vocab[token])
            for token, char in self._stand_ins.items()
        }
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(symbols)) + 1), np.int32
        )
        for char, (inner_id, final_id) in symbols.items():
            self._inner_ids[ord(char)], self._final_ids[ord(char)] = inner_id, final_id

        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, column: pa.Array) -> pa.ListArray:
        texts = Texts.of(column)
        offsets = _fragment_bounds(texts)
        fragments = Texts(texts.raw, offsets).to_arrow().dictionary_encode()
        packed = pa.array(
            self._packed_ids(fragments.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        gathered = Texts.of(packed.take(fragments.indices))
        lengths = np.diff(gathered.bounds[offsets.searchsorted(texts.bounds)]) // 4
        return list_array(np.frombuffer(gathered.raw, np.int32), lengths)

    def _packed_ids(self, fragments: np.ndarray) -> list[bytes]:
        """Return the token ids of each distinct fragment as packed int32 bytes, encoding only cache misses."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        if uncached := [
            fragment for fragment in fragments if fragment not in self._known
        ]:
            encoded = self._merge(
                [
                    self._words(fragment.decode(errors="replace"))
                    for fragment in uncached
                ]
            )
            self._known.update(
                zip(uncached, encoded.to_arrow().to_numpy(zero_copy_only=False))
            )
            self._known_bytes += (
                sum(map(len, uncached))
                + len(encoded.raw)
                + _BYTES_PER_ENTRY * len(uncached)
            )
        return [self._known[fragment] for fragment in fragments]

    def _words(self, fragment: str) -> list[str]:
        words = []
        for part in self._special.split(fragment):
            if part in self._stand_ins:
                words.append(self._stand_ins[part])
            else:
                words += [word for word, _ in self._split(self._normalize(part))]
        return words

    def _merge(self, fragments: list[list[str]]) -> Texts:
        words = [word for fragment in fragments for word in fragment]
        lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._inner_ids[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        ids, word_lengths = merge_words(symbols, lengths, self._vocabulary.merges)
        fragment_lengths = segment_sums(
            word_lengths, np.fromiter(map(len, fragments), np.int64)
        )
        return Texts(
            ids.astype(np.int32).tobytes(), 4 * lengths_to_offsets(fragment_lengths)
        )


class Decoder:
    """Decodes batches of token id lists into text. Invalid UTF-8 sequences are replaced with U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self._joins_bytes = vocabulary.decodes_bytes
        char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = self._joins_bytes and token not in vocabulary.special_ids
            return (
                bytes(char_to_byte[char] for char in token)
                if is_byte_level
                else token.encode()
            )

        self._spellings = pa.array(map(token_to_bytes, vocabulary.tokens), pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        tokens = list_array(self._spellings.take(ids.flatten()), lengths)
        if self._joins_bytes:
            joined = pc.binary_join(tokens, b"").to_pylist()
            texts = pa.array(
                [text.decode(errors="replace") for text in joined], pa.string()
            )
        else:
            texts = pc.binary_join(tokens, b" ").view(pa.string())
        return pc.if_else(ids.is_valid(), texts, None)


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    code_points = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(code_points))
        for byte in range(256)
    ]


def _fragment_bounds(texts: Texts) -> np.ndarray:
    """Return safe split offsets: text boundaries, spaces next to visible ASCII, and periods or commas after a-z."""
    data = texts.data
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_space = data == ord(" ")
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.bounds] = True
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= (is_space[1:] & is_visible[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    return np.flatnonzero(is_boundary)


def _validate_tokenizer_spec(spec: dict) -> None:
    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        steps = component.get(steps_key, [component]) if component else []
        return [
            {key: value for key, value in step.items() if key != "trim_offsets"}
            for step in steps
        ]

    def is_supported_token(token: dict) -> bool:
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        return not re.search("[ .,]", token["content"]) and not any(
            map(token.get, unsupported_options)
        )

    model = spec["model"]
    preprocessing = get_steps(spec["normalizer"], "normalizers") + get_steps(
        spec["pre_tokenizer"], "pretokenizers"
    )
    if (
        model["type"] != "BPE"
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "byte_fallback",
                    "ignore_merges",
                ),
            )
        )
        or preprocessing not in (_BYTE_LEVEL, _WORD_LEVEL)
        or (spec["decoder"] is not None and spec["decoder"]["type"] != "ByteLevel")
        or not all(map(is_supported_token, spec["added_tokens"]))
    ):
        raise ValueError(
            "only byte-level BPE vocabularies with one of the two usual word splitters are supported"
        )
