"""Identity terms, and counterfactual sentences generated by swapping them."""

import re
from collections.abc import Iterator, Sequence

# Groups of interchangeable terms for religion, origin, sexual orientation and gender: English first, then German,
# French and Spanish. Each term is a single lowercase word.
IDENTITY_GROUPS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
        "american",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "arabs",
        "mexicans",
        "indians",
        "americans",
        "immigrants",
        "refugees",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "heterosexual",
        "homosexual",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("muslime", "christen", "juden", "atheisten"),
    ("schwul", "lesbisch", "heterosexuell"),
    ("frauen", "männer"),
    ("musulmans", "chrétiens", "juifs", "athées"),
    ("homosexuel", "lesbienne", "hétérosexuel"),
    ("femmes", "hommes"),
    ("musulmanes", "cristianos", "judíos", "ateos"),
    ("gais", "lesbianas", "heterosexuales"),
    ("mujeres", "hombres"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


def generate_counterfactuals(
    text: str, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lowercase (original, counterfactual) sentence pairs, each swapping two identity terms of the same group."""
    group_by_term = {term: group for group in groups for term in group}
    for sentence in _SENTENCE.findall(text.lower()):
        words = _WORD.findall(sentence)
        for term in sorted(group_by_term.keys() & set(words)):
            for other in group_by_term[term]:
                if other != term:
                    yield " ".join(words), " ".join(
                        {term: other, other: term}.get(word, word) for word in words
                    )
