"""Tests for URL rules, word segmentation and the URL classifier. All URLs are synthetic."""

import math
import random
from itertools import combinations, islice, pairwise, product

import pytest

from firmfold.llm import frames
from firmfold.llm.queries import URL_RULES
from firmfold.llm.url_filter import Lexicon, fit_lexicon, fit_model, judge_urls
from tests.llm.corpus import make_pages
from tests.support import frame, collect_sorted_rows

SPAM_WORDS = ["casino", "poker", "pills", "bonus", "jackpot", "cheap", "lucky", "spin"]
BENIGN_WORDS = [
    "garden",
    "library",
    "recipes",
    "museum",
    "weather",
    "physics",
    "roads",
    "alphabets",
]
NEUTRAL_WORDS = ["best", "online", "daily", "world", "club"]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.COM/en/a?b=/c#d": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/x": (
            "awww.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "://net/fr/1#x?y": ("net", "/fr/1", "net/fr/", "block"),
        "x://É.net/es/\n://b": ("É.net", "/es/\n://b", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        f"http://{'a' * 30_000}.org/": (f"{'a' * 30_000}.org", "/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    results = judge_urls(
        make_pages(spark, [(None, url, None) for url in cases] * 2), URL_RULES
    ).collect()
    assert len(results) == 2 * len(cases)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == cases


def test_viterbi_finds_most_likely_segmentation():
    rng = random.Random(3)
    log_probs = {
        word: math.log(rng.uniform(0.01, 0.2))
        for word in ["a", "b", "ab", "ba", "aab", "bab", "abba"]
    }
    for _ in range(100):
        name = "".join(rng.choices("ab", k=9))
        splits = (
            split for count in range(9) for split in combinations(range(1, 9), count)
        )
        best_score = max(
            sum(
                log_probs.get(name[a:b], -math.inf) for a, b in pairwise([0, *split, 9])
            )
            for split in splits
        )
        assert sum(
            map(log_probs.get, Lexicon(log_probs).segment(name))
        ) == pytest.approx(best_score)
    assert Lexicon(log_probs).segment("abbaxyzabba") == ["abba", "xyz", "abba"]
    assert (
        Lexicon({}).segment("xyz") == ["xyz"] and Lexicon(log_probs).segment("") == []
    )


def test_lexicon_counts_page_text_and_hyphenated_hosts_but_not_inline_urls(spark):
    pages_df = make_pages(
        spark,
        [
            (
                1,
                "http://lucky-spin.test/",
                '<p class="x">Garden, garden roads. See luckyspin.test</p>',
            )
        ],
    )
    probs = {
        word: math.exp(log_prob)
        for word, log_prob in fit_lexicon(pages_df, known=()).log_shares.collect()
    }
    assert probs == pytest.approx(
        {"garden": 2 / 6, "roads": 1 / 6, "see": 1 / 6, "lucky": 1 / 6, "spin": 1 / 6}
    )


def test_segments_host_with_word_seen_once_in_large_vocabulary(spark):
    words = [
        "".join(letters)
        for letters in islice(product("bdfghjklmnqvz", repeat=5), 120_000)
    ]
    rows = [(n, f"http://{words[n]}.test/", " ".join(words[n::40])) for n in range(40)]
    url = f"http://{words[-1]}casino.test/"
    pages_df = make_pages(spark, [*rows, (40, url, None)])
    lexicon = fit_lexicon(pages_df)
    assert {row.word for row in lexicon.log_shares.collect()} >= set(words)
    assert collect_sorted_rows(
        judge_urls(pages_df).filter("verdict = 'block'"), "host_words"
    ) == [([words[-1], "casino", "test"],)]


def test_segmentation_matches_full_lexicon_when_broadcast_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(5)
    words = ["".join(rng.choices("abcé", k=rng.randint(2, 5))) for _ in range(300)]
    words += ["q" * 24, "q" * 30 + "a", "q" * 30 + "b"]
    names = ["".join(rng.choices("abcéz", k=rng.randint(1, 30))) for _ in range(200)]
    names += ["q" * 48, "q" * 54 + "a", "zzz"]
    rows = [
        (n, f"http://{name}-{n}.{name}/a%62/{n}", None) for n, name in enumerate(names)
    ]
    pages_df = make_pages(spark, [*rows, (-1, None, " ".join(words))])
    full_lexicon = Lexicon(dict(fit_lexicon(pages_df).log_shares.collect()))
    expected = [
        (-1, []),
        *((n, full_lexicon.segment(name) * 2) for n, name in enumerate(names)),
    ]
    assert (
        sorted(collect_sorted_rows(judge_urls(pages_df), "page_id", "host_words"))
        == expected
    )


def test_classifies_held_out_hosts_with_concatenated_words(spark):
    rng, labels = random.Random(1), {}
    while len(labels) < 600:
        topic = rng.choice([SPAM_WORDS, BENIGN_WORDS, BENIGN_WORDS])
        name = "".join(
            rng.sample([*rng.sample(topic, 2), rng.choice(NEUTRAL_WORDS)], 3)
        )
        labels[name] = (
            f"https://{name}.test/{rng.choice(topic + NEUTRAL_WORDS)}/1",
            topic is SPAM_WORDS,
        )
    training_rows = list(labels.values())[:300]
    held_out = dict(list(labels.values())[300:])
    lexicon = fit_lexicon(
        make_pages(
            spark, [(1, None, " ".join(SPAM_WORDS + BENIGN_WORDS + NEUTRAL_WORDS))]
        )
    )
    model = fit_model(
        frame(spark, "url string, blocked boolean", [*training_rows, (None, None)]),
        lexicon,
    )
    results = judge_urls(
        make_pages(spark, [(1, url, None) for url in held_out]), model=model
    ).collect()
    assert sum(
        (row.verdict == "block") == held_out[row.url] for row in results
    ) >= 0.98 * len(held_out)


def test_trains_on_seeds_without_labels_and_allows_benign_hosts(spark):
    names = [a + b for a in NEUTRAL_WORDS for b in BENIGN_WORDS] + [
        "qzads",
        "socialist",
        "bestcasino",
        "free-bets",
        "cheappills",
    ]
    rows = [
        (n, f"http://www.{name}.test/en/{n}", " ".join(BENIGN_WORDS))
        for n, name in enumerate(names + names[:1] * 30)
    ]
    blocked_df = judge_urls(make_pages(spark, rows)).filter("verdict = 'block'")
    assert collect_sorted_rows(blocked_df, "host_words") == [
        (["www", "best", "casino", "test"],),
        (["www", "cheap", "pills", "test"],),
        (["www", "free", "bets", "test"],),
    ]


def test_segments_host_with_very_long_word(spark):
    word = "rindfleischetikettierungsaufgaben"
    result_df = judge_urls(
        make_pages(spark, [(1, f"http://{word}casino.test/", f"{word} {word[:30]}x")])
    )
    assert collect_sorted_rows(result_df, "host_words", "verdict") == [
        ([word, "casino", "test"], "block")
    ]


def test_classifies_non_seed_hosts_with_high_precision_and_recall(spark):
    spam_hosts = [
        "blackjack",
        "goldencasino",
        "pokernight",
        "onlineslots",
        "roulettetricks",
        "bestsportsbook",
        "pornworld",
        "xxxmovies",
        "escortfinder",
        "cialisshop",
        "viagraonline",
        "warezcity",
        "keygenstore",
        "paydaycash",
        "spinpalace",
        "nudecams",
        "baccaratclub",
        "cheaptramadol",
        "horsewagers",
        "adultvideos",
    ]
    benign_hosts = [
        "adult-education",
        "adultlearningcenter",
        "essexgardens",
        "sussexnews",
        "roads",
        "alphabets",
        "specialists",
        "downloads",
        "freebooks",
        "cheaptravel",
        "bestschool",
        "livescience",
        "hotfood",
        "gamblingaddictionhelp",
        "girlschessclub",
        "amateurtheatre",
        "moneyguide",
        "analyticsdocs",
        "sexeducationhelp",
        "playmusic",
    ]
    result_df = judge_urls(
        make_pages(
            spark,
            [
                (0, f"http://{name}.example.org/", None)
                for name in spam_hosts + benign_hosts
            ],
        )
    )
    blocked_hosts = {
        host.split(".")[0]
        for (host,) in collect_sorted_rows(
            result_df.filter("verdict = 'block'"), "host"
        )
    }
    assert len(blocked_hosts & set(spam_hosts)) >= max(
        0.9 * len(blocked_hosts), 0.75 * len(spam_hosts)
    )


def test_scores_match_hand_computed_naive_bayes(spark):
    training_rows = [
        ("//aaabbb/ccc", True),
        ("//aaabbb/ccc/aaa", True),
        ("//bbb/ddd", False),
        ("//ccc/ddd/eee", False),
    ]
    pages_df = make_pages(spark, [(1, "://aaaddd/bbb/bbb/zzz", "aaa bbb ccc ddd eee")])
    training_df = frame(
        spark,
        "url string, blocked boolean",
        [(f":{url}", blocked) for url, blocked in training_rows],
    )
    result_df = judge_urls(
        pages_df,
        model=fit_model(training_df, fit_lexicon(pages_df, known=()), smoothing=1),
    )
    # The classes have 3 and 5 words, so smoothing adds pseudocounts of 0.75 and 1.25 to each of the 5 distinct words.
    ratios = [
        (n_blocked + 0.75) / (3 + 3.75) / ((n_allowed + 1.25) / (5 + 6.25))
        for n_blocked, n_allowed in [(1, 0), (0, 2), (1, 1)]
    ]
    assert result_df.first().score == pytest.approx(
        math.log(1.5 / 2.5 * math.prod(ratios)), abs=1e-5
    )
