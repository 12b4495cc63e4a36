"""Surrogates for personal data and secrets in texts.

Detected are e-mail addresses, phone numbers with a country code, IPv4 addresses, payment card
numbers with a valid check digit, secrets after words such as `token =`, and names after a title
such as `Mrs.`.  Each gets a replacement drawn with a secret key: of the same type and format, for
names also of the same gender and script.  The same entity gets the same surrogate everywhere,
even where it is written with other separators.

Names of a document are linked by surname: `Mrs. Anna Smith`, `Dr. Smith` and `Anna Smith` are one
person.  Once a title gives a name away, its words are replaced in the whole document, also where
they stand without a title.

Distinct entities keep distinct surrogates: all of the corpus are checked against each other and
against the entities themselves, and those that collide draw again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.storage import broadcast_if_small
from lodgepole.operators.lineage import reuse

#: Titles by the gender they tell; names after others get given names of either gender.
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "г-жа", "Госпожа")
MALE = ("Mr", "Herr", "Señor", "Sr", "Monsieur", "г-н", "Господин")
TITLES = (*FEMALE, *MALE, "Dr", "Prof")

#: Given names by script and gender, and syllables that surnames are made of.
GIVEN = {
    ("latin", "f"): ("Alma", "Clara", "Edith", "Greta", "Irma", "Lena", "Nora", "Petra", "Rosa", "Vera"),
    ("latin", "m"): ("Anton", "Bruno", "Emil", "Felix", "Hugo", "Karl", "Leo", "Oskar", "Paul", "Viktor"),
    ("cyrillic", "f"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья", "Юлия"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Глеб", "Иван", "Кирилл", "Лев", "Олег", "Павел", "Фёдор"),
}
SYLLABLES = {
    "latin": ("bar", "cel", "dor", "fen", "gal", "hol", "kin", "lam", "mer", "nov", "pel", "ran", "sel", "tor", "vin", "zan"),
    "cyrillic": ("бар", "вел", "гор", "дан", "жар", "зим", "кор", "лад", "мир", "нов", "пол", "рад", "сел", "тор", "хол", "яр"),
}

#: A word of a name, with hyphens and apostrophes but without a contraction such as `'s`.
UPPER = "[" + "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isupper() and c.isalpha()) + "]"
NAME_WORD = rf"{UPPER}[^\W\d_]*(?:-[^\W\d_]+|['’](?!(?:s|d|ll|re|ve)\b)[^\W\d_]+)*"
#: Words in lower case inside names; they do not tell people apart.
PARTICLES = ("van", "von", "de", "der", "den", "del", "della", "di", "da", "dos", "du", "la", "le", "ter", "ten", "bin", "al")
PARTICLE = rf"(?:(?:v[ao]n\ de[rn]|de\ la|{'|'.join(PARTICLES)})\ )?"
INITIALS = rf"(?:{UPPER}\.\ ?)*"

ENTITY = re.compile(
    rf"""
    (?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
    | (?P<phone>(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,3}}(?!\d))
    | (?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))
    | (?P<card>(?<!\w)(?:\d{{13,19}}|\d{{4}}(?P<gap>[ -])\d{{4}}(?P=gap)\d{{4}}(?P=gap)\d{{1,4}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}})(?!\w))
    | (?P<label>(?i:(?<![^\W_])(?:api)?key|passw(?:or)?d|secret|token)|(?<=[a-z])Key)["']?\s?[ \t]*[:=](?:\s?[ \t]*(?P<quote>["'])|[ \t]*)
      (?P<secret>(?(quote)[^\s"']{{8,}}(?=["'])|[^\s"']\S{{7,}}))
    | (?<!\w)(?P<title>{"|".join(TITLES)})\.?\ (?P<name>{INITIALS}{PARTICLE}{NAME_WORD}(?:\ {INITIALS}{PARTICLE}{NAME_WORD})*)
    """,
    re.VERBOSE,
)
#: Characters of which every entity has at least one; texts without them are not searched.
HINTS = re.compile("[@+0-9\"'=:]|" + "|".join(TITLES))

#: Attempts at which the surrogate of a number keeps its length.
NUMBER_ATTEMPTS = 4
#: Most documents with redrawn surrogates for which these are broadcast.
BROADCAST_ROWS = 100_000


def luhn_valid(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


@dataclass(eq=False)
class Person:
    """Someone whom titled names of a document mean: gender (`f`, `m` or `?`), given names and surname."""

    gender: str
    given: list[str]
    surname: str

    def fits(self, given: list[str]) -> bool:
        """Whether the given names agree as far as both are known; an initial agrees with its name."""
        return all(a == b or ("." in a + b and a[0] == b[0]) for a, b in zip(self.given, given, strict=False))

    @property
    def identity(self) -> str:
        return " ".join([self.gender, *self.given, self.surname])


def name_words(name: str) -> list[str]:
    return [word for word in name.split() if word not in PARTICLES]


def linked(names: list[tuple[str, str]]) -> list[Person]:
    """The person behind each titled name (gender and name): the last one of that surname who fits."""
    people: dict[str, list[Person]] = {}
    found = []
    for gender, name in names:
        *given, surname = name_words(name)
        same = people.setdefault(surname, [])
        fitting = (p for p in reversed(same) if (p.gender == gender or "?" in (p.gender, gender)) and p.fits(given))
        person = next(fitting, None)
        if person is None:
            person = Person(gender, given, surname)
        else:
            same.remove(person)
            person.gender = gender if person.gender == "?" else person.gender
            person.given = max(person.given, given, key=lambda words: (len(words), len("".join(words))))
        same.append(person)
        found.append(person)
    return found


def entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Begin, end, kind and identity of every entity in a text, from left to right.

    The identity is what two spellings of one entity share: digits of numbers, lower case of
    addresses, and the gender and fullest name of a person in the text.
    """
    found = list(titled_entities(text))
    people = linked([tuple(value.split(" ", 1)) for _, _, kind, value in found if kind == "name"])
    if not people:
        yield from found
        return
    # Who has a word in their name, the last one mentioned at the end; at first the one mentioned first.
    known: dict[str, dict[Person, None]] = {}

    def mention(person: Person) -> None:
        for word in (*person.given, person.surname):
            if len(word) > 1 and "." not in word:
                known.setdefault(word, {}).pop(person, None)
                known[word][person] = None

    for person in reversed(people):
        mention(person)
    some = "|".join(map(re.escape, sorted(known, key=len, reverse=True)))
    if not some:
        some = r"(?!)"
    untitled = re.compile(rf"(?<!\w)(?:{some})(?!\w)(?:\s+(?:(?:{'|'.join(PARTICLES)})\s+)*(?:{some})(?!\w))*")
    named, last = iter(people), 0
    for begin, end, kind, value in [*found, (len(text), len(text), "", "")]:
        for match in untitled.finditer(text, last, begin):
            *given, word = name_words(match[0])
            latest = list(reversed(known[word]))
            person = next((p for p in latest if p.surname == word and p.fits(given)), latest[0])
            yield *match.span(), "name", person.identity
        if kind == "name":
            person = next(named)
            mention(person)
            value = person.identity
        if kind:
            yield begin, end, kind, value
        last = end


def titled_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """The entities that a text shows by themselves; names only after titles, with the title's gender."""
    if not HINTS.search(text):
        return
    for match in ENTITY.finditer(text):
        kind = match.lastgroup
        begin, end = match.span(kind)
        value = match[kind]
        if kind == "card":
            value = re.sub(r"\D", "", value)
            if not luhn_valid(value):
                continue
        elif kind == "phone":
            value = re.sub(r"\D", "", value)
        elif kind == "email":
            value = value.lower()
        elif kind == "secret":
            # Punctuation after an unquoted value belongs to the text around it.
            value = value.rstrip(".,;:!?)]}>\"'")
            end = begin + len(value)
            # In prose, a noun and a colon introduce ordinary words; only passwords may look like them.
            spoken = value.isalpha() and text[begin - 1].isspace() and not match["label"].lower().startswith("pass")
            if not value or spoken:
                continue
        elif kind == "name":
            gender = "f" if match["title"] in FEMALE else "m" if match["title"] in MALE else "?"
            value = f"{gender} {value}"
        yield begin, end, kind, value


def draws(key: str, kind: str, value: str, attempt: int) -> Iterator[int]:
    """An endless stream of bytes that only the key holder can repeat."""
    turn = 0
    while True:
        yield from hmac.digest(key.encode(), f"{kind}\0{value}\0{attempt}\0{turn}".encode(), hashlib.sha256)
        turn += 1


def pick(stream: Iterator[int], items: str | tuple[str, ...]) -> str:
    return items[(next(stream) << 16 | next(stream) << 8 | next(stream)) % len(items)]


def same_classes(value: str, stream: Iterator[int]) -> str:
    """Every letter and digit replaced by one of its class; hexadecimal text stays hexadecimal."""
    letters = "abcdef" if re.fullmatch(r"[0-9a-fA-F]+", value) else "abcdefghijklmnopqrstuvwxyz"
    classes = ((str.isdigit, "0123456789"), (str.isupper, letters.upper()), (str.isalpha, letters))
    return "".join(next((pick(stream, made) for test, made in classes if test(c)), c) for c in value)


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """The identity that replaces an identity of the same kind.

    Later attempts give longer ones, so that there are always enough: names, addresses and secrets
    grow at once, numbers only after a few attempts, as their length is part of their format.
    """
    stream = draws(key, kind, value, attempt)
    digits = "0" * max(0, attempt - NUMBER_ATTEMPTS)
    if kind == "email":
        user, _, domain = value.partition("@")
        labels = domain.split(".")
        made = same_classes(user + "x" * attempt, stream)
        return f"{made}@{same_classes(''.join(labels[:-1]) or 'mail', stream)}.example"
    if kind == "ip" and digits:
        # No free address of the short kind is left; this range is set aside for examples.
        return "2001:db8:" + ":".join(f"{next(stream) << 8 | next(stream):04x}" for _ in range(6))
    if kind == "ip":
        return ".".join(str(1 + (next(stream) << 8 | next(stream)) % 254) for _ in range(4))
    if kind == "phone":
        return value[:1] + same_classes(value[1:] + digits, stream)
    if kind == "card":
        body = value[:1] + same_classes(value[1:-1] + digits, stream)
        return next(body + d for d in "0123456789" if luhn_valid(body + d))
    if kind == "name":
        gender, _, name = value.partition(" ")
        script = "cyrillic" if re.search("[Ѐ-ӿ]", name) else "latin"
        surname = "".join(pick(stream, SYLLABLES[script]) for _ in range(4 + attempt)).capitalize()
        given = pick(stream, GIVEN[script, gender] if gender in "fm" else GIVEN[script, "f"] + GIVEN[script, "m"])
        return f"{gender} {given} {surname}" if " " in name else f"{gender} {surname}"
    return same_classes(value + "x" * attempt, stream)


def in_format(written: str, kind: str, value: str, identity: str) -> str:
    """An identity written like the text it replaces, with the same separators.

    `value` is the identity replaced: it tells which parts of a name are written.
    """
    if kind in ("card", "phone"):
        digits = iter(identity)
        return "".join(next(digits) if c.isdigit() else c for c in written) + "".join(digits)
    if kind == "name":
        (_, *given, surname), words = identity.split(" "), name_words(written)
        if words[-1] != value.rpartition(" ")[2]:
            return " ".join(given) or surname
        return " ".join([*given, surname]) if len(words) > 1 else surname
    return identity


def find_entities(docs: DataFrame) -> DataFrame:
    """`doc_id`, `kind` and identity (`value`) of all entities, once per document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id.as_py(), kind, value)
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for kind, value in sorted({entity[2:] for entity in entities(text.as_py() or "")})
            ]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            types = (pa.int64(), pa.string(), pa.string())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "kind", "value"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, kind string, value string")


def redrawn(found: DataFrame, key: str) -> DataFrame:
    """`kind`, `value` and `attempt` of the entities whose first surrogate collides.

    In every round the surrogates of one attempt are compared with all settled ones and with the
    entities themselves; of several equal ones the smallest entity keeps it, the rest draw again.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("kind", "value", "attempt")), strict=True)
            yield batch.append_column("drawn", pa.array([surrogate(key, *row) for row in rows], pa.string()))

    schema = "kind string, value string, attempt int, drawn string"
    known = reuse(found.select("kind", "value").distinct())
    taken = known.select("kind", F.col("value").alias("drawn"))
    pending, settled, attempt = known, None, 0
    while True:
        drawn = reuse(pending.withColumn("attempt", F.lit(attempt)).mapInArrow(draw, schema))
        first = drawn.groupBy("kind", "drawn").agg(F.min("value").alias("value"))
        winners = reuse(first.join(taken, ["kind", "drawn"], "left_anti"))
        losers = reuse(drawn.join(winners, ["kind", "drawn", "value"], "left_anti").select("kind", "value"))
        if attempt:
            again = drawn.join(winners, ["kind", "drawn", "value"]).select("kind", "value", "attempt")
            settled = again if settled is None else settled.union(again)
        if losers.isEmpty():
            return settled if settled is not None else drawn.select("kind", "value", "attempt").limit(0)
        taken, pending, attempt = taken.union(winners.select("kind", "drawn")), losers, attempt + 1


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with every entity in `text` replaced, and `n_replaced`, the places changed.

    All rows and other columns stay.  NULL texts stay NULL.
    """
    found = reuse(find_entities(docs))
    again = redrawn(found, key)
    per_doc = found.join(again, ["kind", "value"]).groupBy("doc_id").agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("redrawn"))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, redrawn_here in zip(batch["text"].to_pylist(), batch["redrawn"].to_pylist(), strict=True):
                attempts = {(x["kind"], x["value"]): x["attempt"] for x in redrawn_here or ()}
                parts, last, count = [], 0, 0
                for begin, end, kind, value in entities(text or ""):
                    made = surrogate(key, kind, value, attempts.get((kind, value), 0))
                    parts += [text[last:begin], in_format(text[begin:end], kind, value, made)]
                    last, count = end, count + 1
                texts.append("".join(parts) + text[last:] if parts else text)
                counts.append(count)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int32()), batch["others"]],
                names=["doc_id", "text", "n_replaced", "others"],
            )

    others = [F.col(name) for name in docs.columns if name not in ("doc_id", "text", "n_replaced")]
    kept = F.struct(F.lit(0).alias("_"), *others).alias("others")
    joined = docs.select("doc_id", "text", kept).join(broadcast_if_small(reuse(per_doc), BROADCAST_ROWS), "doc_id", "left")

    schema = joined.select("doc_id", "text", F.lit(0).alias("n_replaced"), "others").schema
    done = joined.mapInArrow(replace, schema)
    return done.select(*[f"others.{c}" if c not in ("doc_id", "text") else c for c in docs.columns if c != "n_replaced"], "n_replaced")
