"""All names, addresses and numbers in these tests are synthetic."""

import re
from ipaddress import IPv6Address

from crossfoot.llm import queries
from crossfoot.llm.pii import entities, names
from crossfoot.llm.pii.replace import assign_surrogates, replace_personal_data
from crossfoot.llm.pii.surrogates import propose_surrogate
from tests.llm import plain
from tests.llm.corpus import (
    create_documents_df,
    make_documents,
    generate_text,
    write_documents,
)

INJECTED_PII_PATTERN = (
    r"[\w.]+@[\w.]+\.\w+|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}"
)


def replace_pii_in_texts(spark, *texts: str, key: bytes = b"one") -> list[str]:
    return [
        row.text
        for row in replace_personal_data(
            create_documents_df(spark, make_documents(texts)), key
        )
        .orderBy("doc_id")
        .collect()
    ]


def shape(text: str) -> str:
    return re.sub(
        "[A-Z]",
        "A",
        re.sub("[a-z]", "a", re.sub("[0-9]", "9", re.sub("[۰-۹]", "۹", text))),
    )


def test_replaces_injected_pii_and_preserves_clean_texts(spark, documents, tmp_path):
    data_dir = write_documents(
        tmp_path, make_documents(row["text"] for row in documents)
    )
    rows = queries.surrogate_texts(spark, data_dir).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == list(range(len(documents)))
    assert sum(row.n_replaced for row in rows) > 10
    for row, original in zip(rows, documents):
        injected_pii = re.findall(INJECTED_PII_PATTERN, original["text"] or "")
        assert row.n_replaced == len(injected_pii)
        assert not any(value in row.text for value in injected_pii)
        assert injected_pii or row.text == original["text"]


def test_surrogates_preserve_format_and_have_valid_check_digits(spark):
    values = [
        "jo.doe+x@mail.example.org",
        "192.0.2.17",
        "4111 1111 1111 1111",
        "DE89 3704 0044 0532 0130 00",
        "078-05-1120",
        "+1 (202) 555-0143",
        "+49 30 5550 1234",
        "۴۱۱۱۱۱۱۱۱۱۱۱۱۱۱۲",
        "FR14 2004 1010 0505 0001 3M02 606",
        "030 55501234",
        "(0171) 555-0123",
        "01.99.00.12.34",
        "۰۹۱۲۵۵۵۰۱۲۳",
    ]
    (text,) = replace_pii_in_texts(spark, "😀 " + "; ".join(values) + ".")
    surrogates = text[2:-1].split("; ")
    assert list(map(shape, surrogates)) == list(map(shape, values))
    assert not set(surrogates) & set(values)
    assert entities.luhn_remainder(surrogates[2].replace(" ", "")) == 0
    assert [
        entities.iban_remainder(surrogates[i].replace(" ", "")) for i in (3, 8)
    ] == [1, 1]
    assert surrogates[6].replace(" ", "")[3:] == surrogates[9].replace(" ", "")[1:]
    assert surrogates[5].startswith("+1 ") and surrogates[6].startswith("+49 ")


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    english, russian = replace_pii_in_texts(
        spark,
        "Mary Quill met Mr. Vane and QUILL sat with Mary",
        "Анна Петрова и Иван Петров",
    )
    (
        given_name,
        surname,
        _,
        title,
        other_surname,
        _,
        uppercase_surname,
        _,
        _,
        repeated_name,
    ) = english.split()
    assert (
        given_name == repeated_name != "Mary"
        and given_name in names.GIVEN_NAMES["latin", "female"]
    )
    assert (
        uppercase_surname == surname.upper()
        and title == "Mr."
        and len({surname, other_surname, "Quill", "Vane"}) == 4
    )
    female_name, female_surname, _, male_name, male_surname = russian.split()
    assert (
        female_name in names.GIVEN_NAMES["cyrillic", "female"]
        and male_name in names.GIVEN_NAMES["cyrillic", "male"]
    )
    assert re.fullmatch("[А-Я][а-я]+ова", female_surname) and re.fullmatch(
        "[А-Я][а-я]+ов", male_surname
    )
    assert "Петров" not in russian


def test_surrogates_are_consistent_across_formats_and_differ_by_key(spark):
    texts = [
        "+1 (202) 555-0143",
        f"{generate_text(1, 20_000)} 202.555.0143",
        "a@example.com",
        "A@EXAMPLE.COM",
    ]
    result = replace_pii_in_texts(spark, *texts)
    assert (
        re.sub(r"\D", "", result[0])[1:] == re.sub(r"\D", "", result[1])
        and result[2].upper() == result[3]
    )
    assert replace_pii_in_texts(spark, *texts) == result
    assert not set(replace_pii_in_texts(spark, *texts, key=b"two")) & set(result)


def test_pii_lookalikes_are_not_replaced(spark):
    text = "On 2024-05-17 at 10:30, version 1.2.3.4.5 and 300.1.1.1 cost 1234567.89 @home; order 1234567890123. Mark It"
    texts = [text, "She saw the Doctor. Nothing helped under the Apache License."]
    assert replace_pii_in_texts(spark, *texts) == texts


def test_replaces_full_names_and_keeps_email_consistent_with_name(
    spark, without_broadcasts
):
    pii_by_text = {
        "Dr. Alice Thornberry wrote.": ["Alice", "Thornberry"],
        "Ask John F. Marlowe, MARY QUILL or Mr. van der Berg": [
            "John",
            "F",
            "Marlowe",
            "MARY",
            "QUILL",
            "Berg",
        ],
        "Then Angela Brightwater left New York. Brightwater!": [
            "Angela",
            "Brightwater",
            "Brightwater",
        ],
        "آقای رضا احمدی و خانم کریمی رفتند": ["رضا", "احمدی", "کریمی"],
        "Mr.\nŻak, Ms.\u00a0Ł. Vane and Ludo van Beek Jr.": [
            "Żak",
            "Ł",
            "Vane",
            "Ludo",
            "Beek",
        ],
        "at 2001:db8::8a2e:370:7334": ["2001:db8::8a2e:370:7334"],
        "Mary Quill mary.quill@example.org": [
            "Mary",
            "Quill",
            "mary.quill@example.org",
        ],
    }
    rows = (
        replace_personal_data(
            create_documents_df(spark, make_documents(pii_by_text)), b"one"
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, (text, expected) in zip(rows, pii_by_text.items()):
        assert [text[span.start : span.end] for span in row.replaced] == expected
        assert all(
            span.replacement != original
            for span, original in zip(row.replaced, expected)
        )
        assert row.text == plain.spliced(
            text, [(span.start, span.end, span.replacement) for span in row.replaced]
        )
    assert IPv6Address(rows[-2].replaced[0].replacement)
    given_name, surname, email = (
        rows[-1].text.lower().replace("í", "i").replace("ç", "c").split()
    )
    assert email.startswith(f"{given_name}.{surname}@")


def test_corpus_usage_distinguishes_unlisted_names_from_common_words(spark):
    given_names = "Angela Kwame Priya Tomasz Yuki Ingrid Omar Chiara Diego Nkechi Lars Mei Anil Farah Viktor Ayşe".split()
    surnames = "Okafor Nakamura Kowalski Haddad Lindqvist Rossi Patel Nguyen McAllister Öztürk Brown".split()
    injected_names = [f"{first} {last}" for first in given_names for last in surnames]
    clean_texts = [
        "a brown annual report on the brown, green and brown valley",
        "See The Annual Report of Green Valley",
    ]
    texts = [
        f"{generate_text(i, 9)} {name} {generate_text(i, 5)}"
        for i, name in enumerate(injected_names)
    ]
    result = replace_pii_in_texts(
        spark,
        *texts,
        "write to priya.patel@example.org",
        "Mr. Omar Haddad",
        *clean_texts,
    )
    missed = [
        name
        for name, text in zip(injected_names, result)
        if set(name.split()) & set(text.split())
    ]
    assert missed == [
        f"{first} Brown" for first in given_names if first not in ("Priya", "Omar")
    ]
    assert len(missed) <= 0.1 * len(injected_names) and result[-2:] == clean_texts


def test_title_determines_gender_of_unlisted_name_across_texts(spark):
    male_text, female_text, untitled_text = replace_pii_in_texts(
        spark, "Mr. Andrea Vane", "Mrs. Ingrid Vane", "with Andrea Vane"
    )
    assert re.search("(o|us|ian|ard|on)$", male_text.split()[1]) and re.search(
        "(a|ette)$", female_text.split()[1]
    )
    assert untitled_text.split()[1:] == male_text.split()[1:]


def test_surrogate_collision_resolution_matches_sequential_reference(spark):
    values = [("surname", f"name{i}") for i in range(400)] + [
        ("ssn", str(i)) for i in range(10, 60)
    ]
    entities_df = spark.createDataFrame(
        [(*entity, None) for entity in values * 2],
        "kind string, value string, gender string",
    )
    assigned = {
        (row.kind, row.value): (row.kind, row.surrogate)
        for row in assign_surrogates(entities_df, b"one").collect()
    }
    assert set(assigned) == set(values)
    assert len(set(assigned.values()) - set(values)) == len(values)

    expected, attempt = {}, 0
    while pending := sorted(set(values) - set(expected)):
        for kind, value in pending:
            if (
                candidate := (kind, propose_surrogate(b"one", attempt, kind, value))
            ) not in {*values, *expected.values()}:
                expected[kind, value] = candidate
        attempt += 1
    assert attempt > 8 and assigned == expected
