"""Simple, unoptimised reference implementations of the operators, used to compute expected test results."""

import base64
import hashlib
import math
import re
import string
import unicodedata
from bisect import bisect
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations, islice, product
from pathlib import Path
from statistics import fmean

import tiktoken
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crossfoot.llm.vocabularies import vocabulary_path

# The published pre-tokenization regex for the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def spark_hash(*values: bytes) -> int:
    """Compute Spark's ``xxhash64`` over column values given as little-endian bytes."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


@cache
def byte_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def base_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    is_low_quality = len(tokens) < 10 or 100 * num_repeated_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        is_low_quality,
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_word_targets(sizes: dict, weights: dict, max_epochs: float = 3) -> dict:
    """Allocate the word budget across sources by weight, iteratively redistributing any excess over a source's cap."""
    capped = set()
    while True:
        budget = sum(sizes.values()) - max_epochs * sum(
            sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            name: (
                max_epochs * sizes[name]
                if name in capped
                else budget * weights[name] / uncapped_weight
            )
            for name in sizes
        }
        over_cap = {
            source
            for source, target in targets.items()
            if target > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def count_sampled_words(
    docs: list[dict], targets: dict, block: int, ratio: float = (5**0.5 - 1) / 2
) -> Counter:
    """Count sampled words per ``doc_id``, filling each slot with the next block of words from the selected source."""

    def get_shuffle_key(doc: dict) -> int:
        return spark_hash(
            bytes(4), doc["doc_id"].to_bytes(8, "little"), doc["text"].encode()
        )

    streams = {source: [] for source in sorted(targets)}
    for doc in sorted(docs, key=get_shuffle_key):
        streams[doc["source"]] += [doc["doc_id"]] * len(words(doc["text"]))
    source_iterators = [iter(stream * 3) for stream in streams.values()]
    bounds = list(accumulate(math.floor(targets[source] + 0.5) for source in streams))
    word_counts = Counter()
    for slot in range(round(bounds[-1] / block)):
        word_counts.update(
            islice(
                source_iterators[bisect(bounds, slot * ratio % 1 * bounds[-1])], block
            )
        )
    return word_counts


def languages(
    training_docs: list[dict], texts: list[str | None]
) -> list[tuple[str, float]]:
    """Predict each text's language and score from word log frequencies, backing off to the longest known n-grams."""

    def tokenize(text: str | None) -> list[str]:
        return "".join(
            char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
            for char in text or ""
        ).split()

    def extract_features(word: str, order: int) -> list[str]:
        return (
            [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
            if order
            else [word]
        )

    counts = {order: defaultdict(Counter) for order in (0, 4, 3, 2, 1)}
    for doc in training_docs:
        for word, order in product(tokenize(doc["text"]), counts):
            counts[order][doc["lang"]].update(extract_features(word, order))
    totals = {
        order: {lang: freqs.total() for lang, freqs in by_lang.items()}
        for order, by_lang in counts.items()
    }
    labels = sorted(totals[0], key=lambda lang: (-totals[0][lang], lang))

    def get_log_frequency(feature: str, order: int, lang: str) -> float:
        return math.log(
            counts[order][lang][feature] / totals[order][lang]
            or 0.1 / max(totals[order].values())
        )

    @cache
    def score_word(word: str, lang: str) -> float:
        for order, by_lang in counts.items():
            if known_features := [
                x
                for x in extract_features(word, order)
                if any(x in freqs for freqs in by_lang.values())
            ]:
                return fmean(
                    get_log_frequency(feature, order, lang)
                    for feature in known_features
                )
        return 0

    def predict(text: str) -> tuple[str, float]:
        scores = [
            fmean(score_word(word, lang) for word in tokenize(text)) for lang in labels
        ]
        return labels[scores.index(max(scores))], 1 / sum(
            math.exp(score - max(scores)) for score in scores
        )

    return [
        predict(text) if any(map(str.isalpha, text or "")) else ("und", 0.0)
        for text in texts
    ]


def compute_fingerprint_vector(
    text: str | None, uniform_lanes: int, sign_lanes: int
) -> list[int]:
    """Return the element-wise sum of the paragraph hash vectors, before modular reduction."""
    sums = [0] * (uniform_lanes + sign_lanes)
    for paragraph in filter(None, (text or "").split("\n")):
        for lane in range(len(sums)):
            lane_hash = spark_hash(
                lane.to_bytes(4, "little"), hashlib.md5(paragraph.encode()).digest()
            )
            sums[lane] += (
                lane_hash if lane < uniform_lanes else -1 if lane_hash < 0 else 1
            )
    return sums


def spliced(text: str, spans: list[tuple[int, int, str]]) -> str:
    parts, cursor = [], 0
    for start, end, replacement in spans:
        parts += [text[cursor:start], replacement] if start >= cursor else []
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_connected_components(
    docs: list[tuple[int | None, str | None]], threshold_pct: int = 75
) -> list[tuple]:
    """Compare all pairs that share a shingle and return each document's ID, shingle count, minimum reachable ID and degree."""
    shingle_sets = [shingles(text) for _, text in docs]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    components = [{i} for i in range(len(docs))]
    degrees = Counter()
    for left, right in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update((left, right))
            if components[left] is not components[right]:
                for member in (merged := components[left] | components[right]):
                    components[member] = merged

    def get_min_doc_id(component: set[int]) -> int | None:
        return min(
            (docs[i][0] for i in component if docs[i][0] is not None), default=None
        )

    return [
        (docs[i][0], len(shingle_sets[i]), get_min_doc_id(components[i]), degrees[i])
        for i in range(len(docs))
    ]


def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one row per distinct conversation prefix, computed by listing the conversations that share it."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_chars = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_chars[prefix[:depth]] += (len(ids) - 1) * len(
                prefix[-1][1] if prefix else ""
            )

    def build_row(prefix: tuple, ids: list[int]) -> tuple:
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        terminal_digest = sha256(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(prefix)
            )
        )
        return (
            ids[0],
            len(prefix),
            parent_id,
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_chars[prefix],
            terminal_digest,
        )

    return [build_row(prefix, ids) for prefix, ids in ids_by_prefix.items()]


def compute_token_groups(
    texts: list[str | None],
) -> list[list[tuple[list[int], list[int]]]]:
    """Encode each full text with both tokenizer libraries and return its aligned groups of A and B token IDs."""
    a_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(
        model_file=vocabulary_path("piece_bpe_32k.model")
    )

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align_tokens(text: str) -> list[tuple[list[int], list[int]]]:
        ids = a_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ).ids, b_tokenizer.encode(text)
        a_tokens = byte_encoding("byte_bpe_50k.tiktoken").decode_tokens_bytes(ids[0])
        tokens = a_tokens, [
            piece_to_bytes(b_tokenizer.id_to_piece(token_id)) for token_id in ids[1]
        ]
        if any(b"".join(side) != f" {text}".encode() for side in tokens):
            return []
        end_offset_maps = [
            dict(zip(accumulate(map(len, side)), side_ids))
            for side, side_ids in zip(tokens, ids)
        ]
        groups = [([], [])]
        for offset in sorted({*end_offset_maps[0], *end_offset_maps[1]}):
            for side, id_by_end_offset in zip(groups[-1], end_offset_maps):
                side += [id_by_end_offset[offset]] if offset in id_by_end_offset else []
            if all(offset in id_by_end_offset for id_by_end_offset in end_offset_maps):
                groups.append(([], []))
        return groups[:-1]

    return [align_tokens(text or "") for text in texts]


def summarize_alignments(
    alignments: list[list[tuple[list[int], list[int]]]],
) -> list[tuple]:
    """Return the alignment metrics and a digest of the token groups for each text."""
    pair_counts = Counter((a[-1], b[-1]) for groups in alignments for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def build_row(groups: list) -> tuple:
        group_counts = [
            (pair_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups
        ]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(group_counts),
        )
        n_best = sum(count == max_count for count, max_count in group_counts)
        count_sum = sum(count for count, _ in group_counts)
        return *sizes, n_best, count_sum, serialized and sha256(serialized)

    return list(map(build_row, alignments))
