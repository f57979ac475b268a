"""Skip-chain conditional random field (CRF) for tagging names and credentials in text.

The model follows Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities
in Information Extraction" (2004). Adjacent words are connected as in a linear chain. Skip edges
connect equal and similar words at any distance, so evidence from one mention, such as
"Dr. Okafor", propagates to all the others, and a repeated name creates a cycle in the graph.

Most words are fixed to the ordinary label, which breaks the chain at those positions. A word is a
candidate for tagging if it follows a cue, is the local part of an email address or looks like a
key; if it shares a stem with such a word; or if it is a capitalised neighbour of one of these, or
shares a stem with that neighbour. If the training data annotates a word without such evidence,
every word in its category also becomes a candidate for that model, for example every capitalised
word that is not in the lexicon.
"""

from collections.abc import Sequence

import numpy as np

from gridtally.llm import words as traits
from gridtally.llm.languages import COMMON_WORDS
from gridtally.llm.pii_patterns import Span, find_pattern_spans
from gridtally.llm.random_field import Graph, RandomField, train_random_field
from gridtally.llm.tasks import lengths_to_offsets
from gridtally.llm.words import Lexicon, TokenizedTexts, mix64

LABELS = ("ordinary", "name", "username", "secret", "account")

# Cue words that often appear shortly before PII, grouped by cue type.
CUES = {
    "title": "mr mrs ms mx dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "greeting": "dear hello hi regards sincerely thanks liebe lieber bonjour cordialement hola",
    "naming": "name named contact author signed patient heiße nom appelle nombre llamo",
    "username": "user username login nickname benutzer benutzername utilisateur usuario",
    "secret": "password passwd pwd token secret apikey api_key access_token passwort contraseña",
    "account": "account passport ssn iban konto kontonummer compte passeport cuenta pasaporte",
}
# Generic mailbox names and salutations that do not identify a person.
GENERIC_WORDS = "info support sales admin office mail noreply team service help sir madam customer all"

_COMMON, _FIRST_CUE = 1, 2
_N_CLASSES = _FIRST_CUE + len(CUES)
_LEXICON = Lexicon(
    {_COMMON: [*COMMON_WORDS, *GENERIC_WORDS.split()]}
    | {
        class_id: words.split()
        for class_id, words in enumerate(CUES.values(), _FIRST_CUE)
    }
)

_LOWER, _TITLE, _CAPITALS, _NUMBER, _LONG_NUMBER, _MIXED, _LOWER_KEY, _KEY = range(
    _N_SHAPES := 8
)
_TIGHT, _BLANK, _AT, _ASSIGN, _NEWLINE, _STOP, _COMMA = range(_N_GAPS := 7)
_OUTSIDE, _MAILBOX, _IN_PATTERN = range(_N_PLACES := 3)
_JOINED, _PARTED, _EQUAL, _SIMILAR = range(_N_EDGE_KINDS := 4)

_CUE_WINDOW = 3
_KEY_LENGTH = 16
_STEM_LENGTH = 5
# The first feature of a word without evidence is its category ("sort"): its shape and whether it
# is in the lexicon.
_SORT_FEATURE_IDS = _N_PLACES * _N_SHAPES + np.arange(2 * _N_SHAPES)
# Cardinality of each feature returned by `WordGraph._features`.
_FEATURE_SIZES = (
    _N_PLACES * _N_SHAPES + len(_SORT_FEATURE_IDS),
    _N_SHAPES * _N_GAPS,
    _N_CLASSES * _N_GAPS,
    _N_CLASSES * _N_SHAPES,
    _N_CLASSES * _N_CLASSES,
    _N_CLASSES * _N_SHAPES * 2,
    _N_CLASSES * _N_SHAPES * 2,
)


class WordGraph:
    """Graph of the candidate words in a batch of texts. Edges never cross text boundaries.

    Words in the given `categories` are candidates even without evidence.
    """

    def __init__(
        self,
        texts: list[str],
        pattern_spans: Sequence[list[Span]],
        categories: Sequence[int] = (),
    ):
        self._words = words = TokenizedTexts(texts)
        self._n_texts = len(texts)
        self._classes = _LEXICON.classify(words.hashes)
        self._first, self._traits = words.traits()
        self._places = np.full(len(words), _OUTSIDE, np.uint8)
        for text_index, spans in enumerate(pattern_spans):
            for kind, start, end in spans:
                self._places[words.touching(text_index, start, end)] = _IN_PATTERN
                if kind == "email":
                    local_part = words.touching(
                        text_index, start, texts[text_index].index("@", start)
                    )
                    self._places[local_part] = _MAILBOX
        seeds = self._seeds()
        self._nodes = self._evident = self._open_words(seeds)
        if len(categories):
            unmatched = np.flatnonzero(self._places == _OUTSIDE)
            self._nodes = np.union1d(
                self._evident, unmatched[np.isin(self._sorts(unmatched), categories)]
            )
        edges = zip(self._chain_edges(), self._skip_edges(np.isin(self._nodes, seeds)))
        self.graph = Graph(self._features(), *map(np.concatenate, edges))

    def labels_of(self, annotations: Sequence[list[Span]]) -> np.ndarray:
        """Return each node's label from the annotated spans, ignoring kinds not in `LABELS`."""
        return self._word_labels(annotations)[self._nodes]

    def missing_sorts(self, annotations: Sequence[list[Span]]) -> np.ndarray:
        """Return the categories of annotated words that are neither nodes nor in a pattern match."""
        annotated = np.flatnonzero(
            self._word_labels(annotations) * (self._places == _OUTSIDE)
        )
        return np.unique(self._sorts(np.setdiff1d(annotated, self._nodes)))

    def _word_labels(self, annotations: Sequence[list[Span]]) -> np.ndarray:
        labels = np.zeros(len(self._words), np.intp)
        for text_index, spans in enumerate(annotations):
            for kind, start, end in spans:
                if kind in LABELS:
                    labels[self._words.touching(text_index, start, end)] = LABELS.index(
                        kind
                    )
        return labels

    def spans_of(self, labels: np.ndarray) -> list[list[Span]]:
        """Return each text's tagged spans outside pattern matches.

        Adjacent words with the same label are merged unless a delimiter separates them.
        """
        is_tagged = (labels > 0) & (self._places[self._nodes] == _OUTSIDE)
        nodes = self._nodes[is_tagged]
        labels = labels[is_tagged]
        continues_span = (np.diff(nodes, prepend=-2) == 1) & (
            labels == np.roll(labels, 1)
        )
        continues_span &= self._gaps(nodes) <= _BLANK
        spans = [[] for _ in range(self._n_texts)]
        columns = (
            self._words.owner[nodes],
            labels,
            *self._words.spans(nodes),
            continues_span,
        )
        for text_index, label, start, end, should_merge in zip(
            *(column.tolist() for column in columns)
        ):
            spans[text_index].append(
                (
                    LABELS[label],
                    spans[text_index].pop()[1] if should_merge else start,
                    end,
                )
            )
        return spans

    def _shapes(self, word_indices: np.ndarray) -> np.ndarray:
        flags = self._traits[word_indices] & (
            traits.UPPER | traits.LOWER | traits.DIGIT | traits.UNDERSCORE
        )
        lengths = self._words.lengths()[word_indices]
        is_key = (flags & traits.DIGIT > 0) & (lengths >= _KEY_LENGTH)
        rules = {
            _LONG_NUMBER: (flags == traits.DIGIT) & (lengths > 4),
            _NUMBER: flags == traits.DIGIT,
            _KEY: is_key & (flags & traits.UPPER > 0),
            _LOWER_KEY: is_key,
            _MIXED: flags & (traits.DIGIT | traits.UNDERSCORE) > 0,
            _CAPITALS: flags == traits.UPPER,
            _TITLE: self._first[word_indices] == traits.UPPER,
        }
        return np.select(list(rules.values()), list(rules), _LOWER)

    def _sorts(self, word_indices: np.ndarray) -> np.ndarray:
        return _SORT_FEATURE_IDS[
            (self._classes[word_indices] > 0) * _N_SHAPES + self._shapes(word_indices)
        ]

    def _gaps(self, word_indices: np.ndarray) -> np.ndarray:
        """Classify the separator before each word. The start of a text counts as a newline."""
        flags = self._traits[word_indices - 1]
        rules = {
            _NEWLINE: ~self._in_text(word_indices, -1) | (flags & traits.NEWLINE > 0),
            _AT: flags & traits.AT > 0,
            _ASSIGN: flags & traits.ASSIGN > 0,
            _TIGHT: flags & (traits.BLANK | traits.COMMA) == 0,
            _STOP: flags & traits.STOP > 0,
            _COMMA: flags & traits.COMMA > 0,
        }
        return np.select(list(rules.values()), list(rules), _BLANK)

    def _in_text(self, word_indices: np.ndarray, shift: int) -> np.ndarray:
        """Return whether each word index stays within its text when moved by `shift`."""
        text_indices = self._words.owner[word_indices]
        offsets = self._words.offsets
        return (word_indices + shift >= offsets[text_indices]) & (
            word_indices + shift < offsets[text_indices + 1]
        )

    def _neighbours(
        self, word_indices: np.ndarray, shifts: Sequence[int]
    ) -> np.ndarray:
        return np.concatenate(
            [
                word_indices[self._in_text(word_indices, shift)] + shift
                for shift in shifts
            ]
        )

    def _may_be_personal(self, word_indices: np.ndarray) -> np.ndarray:
        return word_indices[
            (self._classes[word_indices] == 0)
            & (self._places[word_indices] != _IN_PATTERN)
        ]

    def _seeds(self) -> np.ndarray:
        """Return the indices of seed words, which have direct evidence of being PII."""
        cues = np.flatnonzero(self._classes >= _FIRST_CUE)
        long_words = np.flatnonzero(self._words.lengths() >= _KEY_LENGTH)
        seeds = (
            self._neighbours(cues, range(1, _CUE_WINDOW + 1)),
            self._neighbours(np.flatnonzero(self._traits & traits.AT), [1]),
            np.flatnonzero(self._places == _MAILBOX),
            long_words[self._shapes(long_words) >= _LOWER_KEY],
        )
        return self._may_be_personal(np.unique(np.concatenate(seeds)))

    def _stems(self, word_indices: np.ndarray) -> np.ndarray:
        """Return stem hashes, which are equal for words with the same prefix in the same text."""
        return self._words.stems(word_indices, _STEM_LENGTH) ^ mix64(
            self._words.owner[word_indices]
        )

    def _open_words(self, seeds: np.ndarray) -> np.ndarray:
        has_seed = np.bincount(self._words.owner[seeds], minlength=self._n_texts) > 0
        eligible = self._may_be_personal(np.flatnonzero(has_seed[self._words.owner]))
        stems = self._stems(eligible)
        mentions = eligible[np.isin(stems, self._stems(seeds))]
        prose_mentions = mentions[self._places[mentions] == _OUTSIDE]
        neighbours = self._may_be_personal(self._neighbours(prose_mentions, [-1, 1]))
        expanded_mentions = np.concatenate(
            (mentions, neighbours[self._shapes(neighbours) == _TITLE])
        )
        return eligible[np.isin(stems, self._stems(expanded_mentions))]

    def _chain_edges(self) -> tuple[np.ndarray, ...]:
        nodes = self._nodes
        tails = np.flatnonzero(
            (np.diff(nodes, prepend=-2) == 1) & self._in_text(nodes, -1)
        )
        same_region = self._places[nodes[tails]] == self._places[nodes[tails] - 1]
        kinds = np.where(
            same_region & (self._gaps(nodes[tails]) <= _BLANK), _JOINED, _PARTED
        )
        return tails - 1, tails, kinds, np.ones(len(tails))

    def _skip_edges(self, is_seed: np.ndarray) -> tuple[np.ndarray, ...]:
        """Connect each mention to the first seed with its stem, so n mentions need O(n) edges.

        The non-seed mentions of a stem share one unit of edge weight, regardless of their number.
        """
        stems = self._stems(self._nodes)
        order = np.lexsort((~is_seed, stems))
        anchors = order[np.searchsorted(stems[order], stems)]
        tails = np.flatnonzero(anchors != np.arange(len(anchors)))
        heads = anchors[tails]
        hashes = self._words.hashes[self._nodes]
        kinds = np.where(hashes[heads] == hashes[tails], _EQUAL, _SIMILAR)
        n_non_seeds = np.bincount(anchors[~is_seed], minlength=len(anchors))
        return heads, tails, kinds, 1 / np.where(is_seed[tails], 1, n_non_seeds[heads])

    def _features(self) -> np.ndarray:
        nodes = self._nodes
        shape = self._shapes(nodes)
        gap = self._gaps(nodes)
        lag1_class, lag2_class, lag3_class = (
            self._classes[np.maximum(nodes - lag, 0)].astype(np.intp)
            * self._in_text(nodes, -lag)
            for lag in range(1, _CUE_WINDOW + 1)
        )
        after_capitalised = (self._shapes(nodes - 1) == _TITLE) & (gap <= _BLANK)
        has_evidence = np.isin(nodes, self._evident)
        features = (
            np.where(
                has_evidence,
                self._places[nodes] * _N_SHAPES + shape,
                self._sorts(nodes),
            ),
            shape * _N_GAPS + gap,
            lag1_class * _N_GAPS + gap,
            lag1_class * _N_SHAPES + shape,
            lag2_class * _N_CLASSES + lag1_class,
            (lag2_class * _N_SHAPES + shape) * 2 + after_capitalised,
            (lag3_class * _N_SHAPES + shape) * 2 + after_capitalised,
        )
        return np.stack(features, axis=1) + lengths_to_offsets(_FEATURE_SIZES)[:-1]


def train_tagger(examples: Sequence[tuple[str, list[Span]]]) -> RandomField:
    """Train the CRF on texts with annotated spans. Cases unseen in training default to ordinary."""
    texts = [text for text, _ in examples]
    annotations = [spans for _, spans in examples]
    pattern_spans = [find_pattern_spans(text) for text in texts]
    word_graph = WordGraph(
        texts, pattern_spans, WordGraph(texts, pattern_spans).missing_sorts(annotations)
    )
    node_weights = np.zeros((sum(_FEATURE_SIZES), len(LABELS)))
    edge_weights = np.stack(
        [np.eye(len(LABELS)) * (kind != _PARTED) for kind in range(_N_EDGE_KINDS)]
    )
    labels = word_graph.labels_of(annotations)
    return train_random_field(
        word_graph.graph, labels, RandomField(node_weights, edge_weights)
    )


def predict_spans(
    model: RandomField, texts: list[str], pattern_spans: Sequence[list[Span]]
) -> list[list[Span]]:
    """Return the spans that the model predicts for each text in addition to its pattern matches."""
    # A category's weights stay zero unless its words were candidates during training.
    word_graph = WordGraph(
        texts,
        pattern_spans,
        _SORT_FEATURE_IDS[model.node_weights[_SORT_FEATURE_IDS].any(axis=1)],
    )
    beliefs, _ = model.beliefs(word_graph.graph)
    return word_graph.spans_of(beliefs.argmax(axis=1))
