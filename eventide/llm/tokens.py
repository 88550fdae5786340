"""Byte-pair token numbers of whole text columns."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How this family of vocabularies cuts a text before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TWO_SPACES = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]{2}"


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content: a base64 token and its number per line."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs}, special_tokens={})


@lru_cache(maxsize=2)
def _spaced(ranks: bytes) -> np.ndarray:
    """Which token numbers start with a space."""
    enc = encoding(ranks)
    return np.array([enc.decode_single_token_bytes(n)[:1] == b" " for n in range(enc.n_vocab)])


def encode(texts: pa.Array, ranks: bytes, count_only: bool = False) -> tuple[np.ndarray | None, np.ndarray]:
    """The token numbers of all texts in a row, and how many each text has.

    With ``count_only`` the numbers are not put together.

    The cutting pattern never joins what stands left of a lone space with what stands
    right of it. So texts without two white-space characters in a row are split at
    spaces and each distinct piece of a batch is encoded once. Null counts as empty.
    """
    enc = encoding(ranks)
    texts = pc.fill_null(texts, "")
    plain = np.asarray(pc.invert(pc.match_substring_regex(texts, _TWO_SPACES)).to_numpy(zero_copy_only=False), bool)
    pieces = pc.split_pattern(texts, " ")
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))]).astype(np.int64)
    coded = pc.dictionary_encode(pc.list_flatten(pieces))
    words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    used = np.zeros(len(words), bool)
    first = np.zeros(len(codes), bool)
    first[bounds[:-1]] = True
    used[codes[np.repeat(plain, np.diff(bounds)) & ~first]] = True
    # Distinct pieces are encoded in one go: each begins with the only token that starts
    # with a space. Those with white space at an end would touch their neighbours.
    edgy = [i for i in np.flatnonzero(used).tolist() if not words[i] or words[i][0].isspace() or words[i][-1].isspace()]
    used[edgy] = False
    joined = np.flatnonzero(used)
    many = enc.encode_to_numpy("".join([f" {words[i]}" for i in joined.tolist()]), disallowed_special=())
    begins = np.flatnonzero(_spaced(ranks)[many])
    # Pieces that begin a text have no space before them; texts cut otherwise come whole.
    whole = texts.to_pylist()
    few = [enc.encode_ordinary(f" {words[i]}") for i in edgy]
    few += [enc.encode_ordinary(words[codes[a]] if p else t) for a, p, t in zip(bounds[:-1], plain, whole)]
    few_sizes = np.array([len(t) for t in few], np.int64)
    flat = np.concatenate([many, np.array([n for t in few for n in t], np.uint32)])
    place = np.zeros(len(words), np.int64)
    place[joined], place[edgy] = np.arange(len(joined)), len(joined) + np.arange(len(edgy))
    codes = place[codes]
    codes[bounds[:-1]] = len(joined) + len(edgy) + np.arange(len(texts))
    codes = codes[first | np.repeat(plain, np.diff(bounds))]
    sizes = np.concatenate([np.diff(np.append(begins, len(many))), few_sizes])
    starts = np.cumsum(sizes) - sizes
    own = sizes[codes]
    ends = np.cumsum(own)
    pieces_of = np.where(plain, np.diff(bounds), 1)
    per_text = np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pieces_of)])])
    if count_only:
        return None, per_text
    return flat[np.repeat(starts[codes] - (ends - own), own) + np.arange(own.sum())], per_text
