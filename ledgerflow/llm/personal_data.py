"""Personal data found by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers; those spans always
stay. Further candidates (loosely written numbers, spelled-out addresses, names) are judged by
labelers: regular expressions, gazetteers and context words vote yes, no or nothing. Expectation
maximisation over the counts of all vote patterns estimates how reliable each labeler is, and a
logistic classifier trained on the resulting probabilities decides about each candidate.

Null and empty texts have no spans. Every occurrence counts, repeated ones too. Where no candidate
exists, no classifier is trained and only the fixed patterns' spans remain."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .spans import Covered, in_order, scan_documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "address", "person")

EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so the scan doesn't retry within a run.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

NUMBER = re.compile(r"(?<![\w.,/+-])\(?[0-9]{2,4}\)?(?:[\x20./-][0-9]{2,4}){2,5}(?![\w/-])")
SPELLED_ADDRESS = re.compile(
    r"(?<!\w)[A-Za-z0-9._-]{1,64}\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]{1,64}(?:(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?)[A-Za-z0-9-]{1,64})+"
)
COMPLETE_ADDRESS = re.compile(r"(?:\.|dot\x20?[\])]\x20?)[A-Za-z]{2,}\Z")
PERSON = re.compile(r"(?<!\w)(?:(?:Mr|Mrs|Ms|Dr|Herr|Frau)\.?\x20)?([A-Z][a-z]+)\x20[A-Z][a-z]+(?!\w)")

GIVEN_NAMES = frozenset(
    "james john robert michael william david richard joseph thomas charles mary patricia jennifer linda elizabeth barbara susan "
    "jessica sarah karen anna peter hans klaus juergen wolfgang sabine petra monika jean pierre marie nathalie isabelle carlos "
    "jose juan carmen maria antonio manuel ana laura".split()
)
TITLE = re.compile(r"(?:Mr|Mrs|Ms|Dr|Herr|Frau)\b")
CALLING = re.compile(r"\b(?:phone|tel|mobile|cell|call|fax|telefon|teléfono|téléphone)\b", re.IGNORECASE)
IDENTITY = re.compile(r"\b(?:ssn|social security|passport|iban|account|customer|patient|born|contact|mail|name|address)\b", re.IGNORECASE)
IMPERSONAL = re.compile(r"\b(?:version|isbn|page|chapter|section|order|model|total|invoice|street|university|inc|ltd)\b", re.IGNORECASE)
SOCIAL_NUMBER = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}\Z")
DATE = re.compile(r"(?:(?:19|20)[0-9]{2}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-](?:19|20)?[0-9]{2})\Z")
CONTEXT = 40
VOTES = "array<struct<kind:string,start:int,end:int,base:boolean,votes:string>>"


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each ``@`` outwards so that long runs of
    word characters cost nothing."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in EMAIL_NAME:
            start -= 1
        host = EMAIL_HOST.match(text, at) if start < at else None
        if host:
            found.append((start, host.end()))
            last = host.end()
        elif start < at:
            last = max(last, at)
        at = text.find("@", max(at + 1, last))
    return found


def fixed_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Spans of the four fixed patterns; a match that fails its check is dropped, without retries."""
    spans = [("email", a, b, True) for a, b in emails(text)]
    spans += [("ip", *m.span(), True) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span(), True))
    spans += [("phone", *m.span(), True) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def vote(kind: str, text: str, start: int, end: int) -> str:
    """One character per labeler: ``+`` personal, ``-`` not personal, ``0`` no opinion."""
    value, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    digits = NOT_DIGIT.sub("", value)
    given = kind == "person" and next((w for w in re.findall(r"[A-Z][a-z]+", value) if not TITLE.match(w)), "").lower() in GIVEN_NAMES
    return "".join(
        (
            "+" if SOCIAL_NUMBER.match(value) else "-" if DATE.match(value) else "0",  # shape of the number
            "0" if kind != "number" else "+" if 9 <= len(digits) <= 15 else "-",  # length of the number
            "0" if kind != "person" else "+" if given else "-",  # gazetteer of given names
            "+" if TITLE.match(value) or kind == "address" else "0",  # courtesy title or spelled-out address
            "+" if CALLING.search(before) else "0",  # words of telephony
            "+" if IDENTITY.search(before) else "0",  # words of identity
            "-" if IMPERSONAL.search(before) or IMPERSONAL.search(after) else "0",  # words of documents and firms
            "+" if given or (kind == "address" and COMPLETE_ADDRESS.search(value)) else "0",  # full name or whole address
        )
    )


LABELERS = 8
LENGTH_VOTE = 1
# How many votes the expectations below count for; beyond that, the votes found decide how reliable a labeler is.
PRIOR_VOTES = 50.0
# How often each labeler is expected to say yes to what isn't personal; to what is, 0.4. The length of a number says little.
FALSE_YES = np.array([0.01, 0.3, 0.1, 0.05, 0.03, 0.03, 0.1, 0.01])


def candidates(text: str) -> list[tuple[str, int, int, bool, str]]:
    """Fixed spans and judged candidates of one text, in order, each with the labelers' votes."""
    spans = fixed_spans(text)
    more = [("number", *m.span()) for m in NUMBER.finditer(text)]
    if "at" in text and ("(" in text or "[" in text):
        more += [("address", *m.span()) for m in SPELLED_ADDRESS.finditer(text)]
    more += [("person", *m.span()) for m in PERSON.finditer(text) if m[1].lower() in GIVEN_NAMES or TITLE.match(m[0])]
    taken = Covered(s[1:3] for s in spans)
    judged = [(k, a, b, False, vote(k, text, a, b)) for k, a, b in more if not taken.meets(a, b)]
    return in_order([*((*s, "") for s in spans), *judged], KINDS)


def reliabilities(votes: np.ndarray, weights: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation for two classes: the probability that each vote pattern is
    personal, and each labeler's chance of each vote in either class.

    ``votes`` holds -1, 0 or 1 per pattern and labeler, ``weights`` how often a pattern occurs."""
    chance = 1 / (1 + np.exp(0.75 - 1.5 * votes.sum(axis=1)))  # a single vote leaves doubt
    likely = np.zeros((2, votes.shape[1], 3))
    false_yes = FALSE_YES[: votes.shape[1]]
    for _ in range(rounds):
        for c, share in enumerate((1 - chance, chance)):
            for v, expected in ((-1, 0.1 if c else 0.4), (0, 0.5), (1, 0.4 if c else false_yes)):
                likely[c, :, v + 1] = ((votes == v) * (share * weights)[:, None]).sum(axis=0) + PRIOR_VOTES * expected
            likely[c] /= likely[c].sum(axis=1, keepdims=True)
        prior = np.clip((chance * weights).sum() / weights.sum(), 0.3, 0.5)
        picked = np.log(likely[:, np.arange(votes.shape[1]), votes + 1]).sum(axis=2)
        chance = 1 / (1 + np.exp(np.clip(picked[0] - picked[1] + np.log((1 - prior) / prior), -50, 50)))
    return chance, likely


def features(kinds: list[str], votes: np.ndarray) -> np.ndarray:
    """Inputs of the span classifier: yes and no votes, the kind, and a constant."""
    shapes = np.array([[k == x for x in KINDS[len(BASE_KINDS) :]] for k in kinds], dtype=float)
    return np.hstack([votes > 0, votes < 0, shapes, np.ones((len(kinds), 1))]).astype(float)


def train_classifier(inputs: np.ndarray, chance: np.ndarray, weights: np.ndarray, steps: int = 3000) -> np.ndarray:
    """Logistic regression on soft labels, by gradient steps with a small quadratic penalty."""
    share, weight = weights / weights.sum(), np.zeros(inputs.shape[1])
    for _ in range(steps):
        error = 1 / (1 + np.exp(-inputs @ weight)) - chance
        weight -= 1.0 * (inputs.T @ (error * share) + 1e-4 * weight)
    return weight


def accepted_patterns(patterns: list[tuple[str, str, int]], least: float = 0.8) -> list[str]:
    """``kind:votes`` of the patterns that the trained classifier takes for personal data.

    A pattern needs a vote in favour besides that for a number's length, which any long number gets, so
    text without any evidence stays untouched."""
    if not patterns:
        return []
    kinds = [k for k, _, _ in patterns]
    votes = np.array([["-0+".index(c) - 1 for c in v] for _, v, _ in patterns])
    weights = 1 + np.log([n for _, _, n in patterns])  # so that frequent patterns don't drown rare ones
    chance, _ = reliabilities(votes, weights)
    inputs = features(kinds, votes)
    decided = 1 / (1 + np.exp(-inputs @ train_classifier(inputs, chance, weights)))
    return sorted(f"{k}:{v}" for (k, v, _), p in zip(patterns, decided) if p >= least and "+" in v[:LENGTH_VOTE] + v[LENGTH_VOTE + 1 :])


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text: ``id_col`` and ``spans`` (see ``spans.SPAN``).

    The driver sees only the counts of vote patterns, at most 3^8 for each kind."""
    found = stage(scan_documents(docs, id_col, text_col, candidates, VOTES), "personal-data")
    judged = found.select(F.explode("spans").alias("s")).where(~F.col("s.base"))
    patterns = judged.groupBy("s.kind", "s.votes").count().orderBy("kind", "votes").collect()
    accepted = accepted_patterns([tuple(r) for r in patterns])
    keep = lambda s: s["base"] | F.concat_ws(":", s["kind"], s["votes"]).isin(accepted) if accepted else s["base"]
    spans = F.transform(F.filter("spans", keep), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    return found.select(id_col, spans.alias("spans"))
