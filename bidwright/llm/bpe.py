"""BPE encoding and decoding of documents, matching the `tokenizers` library for the same tokenizer file."""

import json
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidwright.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    segment_sums,
    iter_text_slices,
)
from bidwright.llm.bpe_merges import MergeRules
from bidwright.llm.frames import apply_text_udf, with_struct_fields

# Each distinct word is encoded once per text slice of this size.
_SLICE_BYTES = 4 << 20

# Limit the tokenizer file size, since the lookup tables built from it are sent to every executor.
_MAX_FILE_BYTES = 64 << 20


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize `text` into an `ids` column, without truncation, padding or added special tokens.

    Special tokens already in the text map to their ids. Null text yields no tokens, and invalid UTF-8
    is treated as U+FFFD. Rows are encoded independently, without a shuffle; empty input yields no rows.
    An existing `ids` column is replaced, and all other columns are preserved.
    """
    codec = BpeCodec(tokenizer_file)
    ids = apply_text_udf(
        "ids array<int>",
        lambda texts: [codec.encode(texts)],
        _valid_utf8_text(),
        max_bytes=_SLICE_BYTES,
    )
    return with_struct_fields(docs, ids)


def decode_documents(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `ids` into a `decoded` column, including special tokens. Null and unknown ids are skipped."""
    codec = BpeCodec(tokenizer_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn("decoded", decode("ids"))


def audit_encoding(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode each `text` within one task, and add `n_tokens`, `ids_sha256` and `decoded_sha256`.

    The ids are hashed as little-endian 32-bit integers, so two encoders can be compared without storing any ids.
    """
    codec = BpeCodec(tokenizer_file)

    def audit(texts: pa.Array) -> tuple[pa.Array, list[str], list[str]]:
        ids = codec.encode(texts)
        decoded = chain.from_iterable(
            codec.decode(ids[row_slice]) for row_slice in iter_text_slices(texts)
        )
        return (
            pc.list_value_length(ids),
            [
                sha256(np.asarray(token_ids.values, "<u4")).hexdigest()
                for token_ids in ids
            ],
            [sha256(text.as_buffer()).hexdigest() for text in decoded],
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_struct_fields(
        docs, apply_text_udf(schema, audit, _valid_utf8_text(), max_bytes=_SLICE_BYTES)
    )


class BpeCodec:
    """Codec for a byte-level BPE tokenizer file. Uses `tokenizers` only for normalization and pre-tokenization."""

    def __init__(self, tokenizer_file: str) -> None:
        path = Path(tokenizer_file)
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor")
        spec = json.loads(path.read_bytes())
        _check_supported(spec)
        model = spec["model"]
        tokenizer = Tokenizer.from_file(str(path))
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.merges = MergeRules(
            model["vocab"], rules, model.get("end_of_word_suffix") or ""
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word_pattern = _word_pattern(spec)

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder, decoding joins the raw vocabulary tokens with spaces.
        self._restores_bytes = spec["decoder"] is not None
        id_to_bytes = {
            token_id: token.encode() for token, token_id in model["vocab"].items()
        }
        id_to_bytes |= self.merges.spellings if self._restores_bytes else {}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._shown = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = texts.fill_null("")
        if self._word_pattern is None:
            return self._encode_each(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        unique_words = dict_array.dictionary
        # Unprintable characters include other whitespace and code points so new that regex engines disagree on them.
        is_plain = np.array(
            [word != "" and word.isprintable() for word in unique_words.to_pylist()],
            bool,
        )
        for special_token in self._special_ids:
            is_plain &= ~np.asarray(pc.match_substring(unique_words, special_token))
        plain_words = unique_words.filter(is_plain).to_pylist()
        other_words = unique_words.filter(~is_plain).to_pylist()
        encoded = pa.concat_arrays(
            [self._encode_plain(plain_words), self._encode_each(other_words)]
        )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return _concat_lists(encoded.take(positions[dict_array.indices]), words.offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        values = pc.list_flatten(ids).fill_null(-1).to_numpy().astype(np.uint64)
        tokens = self._shown.take(np.minimum(values, len(self._shown) - 1))
        offsets = lengths_to_offsets(np.asarray(pc.list_value_length(ids).fill_null(0)))
        if tokens.null_count:
            tokens, offsets = tokens.drop_null(), lengths_to_offsets(
                segment_sums(np.asarray(tokens.is_valid()), offsets)
            )
        if not self._restores_bytes:
            return pc.binary_join(to_list_array(tokens, offsets), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_plain(self, words: list[str]) -> pa.ListArray:
        """Encode words in bulk, normalizing and splitting them as one string with a space delimiter after each."""
        matches = pa.array(
            self._word_pattern.findall(self._normalised(" ".join([*words, ""]))),
            pa.string(),
        )
        is_delimiter = np.asarray(pc.equal(matches, " "))
        dict_array = matches.filter(~is_delimiter).dictionary_encode()
        offsets = np.concatenate(
            [[0], np.flatnonzero(is_delimiter) - np.arange(len(words))]
        )
        return _concat_lists(
            self.merges.encode(dict_array.dictionary).take(dict_array.indices), offsets
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        pieces: list[str | None] = []
        special_ids, offsets = [], [0]
        for text in texts:
            first, *rest = self._special.split(text)
            pieces += self._pieces(first)
            for special_token, segment in zip(rest[::2], rest[1::2]):
                special_ids.append([self._special_ids[special_token]])
                pieces += [None, *self._pieces(segment)]
            offsets.append(len(pieces))
        dict_array = pa.array(pieces, pa.string()).dictionary_encode()
        encoded = self.merges.encode(dict_array.dictionary)
        indices = np.array(dict_array.indices.fill_null(0))
        indices[np.asarray(dict_array.is_null())] = len(encoded) + np.arange(
            len(special_ids)
        )
        return _concat_lists(
            pa.concat_arrays([encoded, pa.array(special_ids, encoded.type)]).take(
                indices
            ),
            offsets,
        )

    def _pieces(self, text: str) -> list[str]:
        text = self._normalised(text)
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]

    def _normalised(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text")


def _concat_lists(
    lists: pa.ListArray, offsets: pa.Array | np.ndarray | list[int]
) -> pa.ListArray:
    """Concatenate the `lists` between each pair of consecutive offsets into one list."""
    values, lengths = flatten_lists(lists)
    return to_list_array(values, lengths_to_offsets(lengths)[np.asarray(offsets)])


def _get_pretokenizers(spec: dict) -> list[dict]:
    pretokenizer = spec["pre_tokenizer"] or {"type": None}
    return pretokenizer.get("pretokenizers", [pretokenizer])


def _word_pattern(spec: dict) -> "regex.Pattern | None":
    """Return a regex for a piece or a space if the tokenizer drops whitespace, which allows per-word encoding."""
    *steps, byte_level = _get_pretokenizers(spec)
    keeps_matches = [
        (step["type"], step.get("behavior"), step.get("invert")) for step in steps
    ] == [("Split", "Removed", True)]
    if (
        not keeps_matches
        or byte_level["use_regex"]
        or not spec["model"].get("end_of_word_suffix")
    ):
        return None
    pattern = regex.compile(steps[0]["pattern"]["Regex"])
    samples = [
        *pattern.findall("a b 1 2 ! ? a\n\tb "),
        *(token["content"] for token in spec["added_tokens"]),
    ]
    if pattern.groups or any(regex.search(r"\s", sample) for sample in samples):
        return None
    return regex.compile(f" |{pattern.pattern}")


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    byte_level = _get_pretokenizers(spec)[-1]
    decoder = spec["decoder"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model.get("type") != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError("the tokenizer's model is not plain BPE")
    if byte_level["type"] != "ByteLevel" or byte_level["add_prefix_space"]:
        raise ValueError("the tokenizer is not byte-level, or adds a leading space")
    non_literal_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    if any(
        token[option]
        for token in spec["added_tokens"]
        for option in non_literal_options
    ):
        raise ValueError("the tokenizer's added tokens are not matched literally")
    if decoder is not None and (
        decoder["type"] != "ByteLevel" or model.get("end_of_word_suffix")
    ):
        raise ValueError("the tokenizer's decoder is not supported")
