"""Match streaming DataFrames against word lists that are too large to inline.

A stream cannot be exploded into words, aggregated and joined back. Instead, each worker loads the
list once from shared storage, as it would model weights.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tonewatch.models.callables import with_model_results
from tonewatch.sources.files import resolve_arrow_path
from tonewatch.sources.scratch import new_scratch_folder


class WordListMatcher:
    def __init__(self, classes: dict[str, str]):
        self._classes = classes
        self._lengths = sorted(set(map(len, classes)), reverse=True)

    def hits(self, text: str) -> dict[str, int]:
        """Count the word list matches in ``text`` by class."""
        tokens = (
            "".join(chars) for is_word, chars in groupby(text, str.isalpha) if is_word
        )
        return Counter(
            filter(None, (self._classes.get(token.lower()) for token in tokens))
        )

    def mentions(self, text: str) -> list[tuple[str, str]]:
        """Return leftmost-longest (name, class) matches not adjacent to a letter or digit."""
        is_boundary = [
            not (character.isalpha() or character.isdecimal())
            for character in f" {text} "
        ]
        matches, next_start = [], 0
        for start in range(len(text)):
            if start < next_start or not is_boundary[start]:
                continue
            for end in (start + length for length in self._lengths):
                if (
                    end <= len(text)
                    and is_boundary[end + 1]
                    and text[start:end] in self._classes
                ):
                    matches.append((text[start:end], self._classes[text[start:end]]))
                    next_start = end
                    break
        return matches


def with_word_list_matches(
    inputs: DataFrame,
    word_list: DataFrame,
    match_fn: Callable[[WordListMatcher, str], object],
    output_column: str,
    output_type: pa.DataType,
) -> DataFrame:
    """Add ``output_column`` by applying ``match_fn`` to each ``model_input``.

    The matcher is built from the (entry, class) rows of ``word_list``.
    """
    folder = new_scratch_folder(word_list.sparkSession, "word-list").qualified()
    word_list.write.parquet(folder)

    def annotate(texts: Sequence[str]) -> list:
        return [match_fn(_load(folder), text) for text in texts]

    return with_model_results(inputs, output_column, annotate, output_type)


@lru_cache(maxsize=2)
def _load(folder: str) -> WordListMatcher:
    filesystem, path = resolve_arrow_path(folder)
    entries, classes = pq.read_table(path, filesystem=filesystem).to_pydict().values()
    return WordListMatcher(dict(zip(entries, classes)))
