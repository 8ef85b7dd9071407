"""Line parsing, hosts and sites on hand-written rows, including damaged lines."""
from clickscope.sources.raw import parse_log, parse_log_positional, rejected_lines, with_record_id

TAB = "\t"


def _lines(spark, values):
    rows = [("/landing/clicklog/dt=2026-11-02/a.log", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string")


def _fields(df):
    return [tuple(r[c] for c in ["visit_time", "user_id", "query", "result_rank", "click_order", "url"])
            for r in df.orderBy("line_no").collect()]


# Made-up log lines for the test, some deliberately damaged.
LINES = [
    "00:00:01\t007\t[天气]\t1\t2\ta.com/x",
    "00:00:01\t007\t[天气]\t1 2\ta.com/x\t",
    " 00:00:01\t007\t[q]\t1 2\ta.com",
    "00:00:01\t007\t\t[q]\t1 2\ta.com",
    "00:00:01\t007\t[a b]\t1 2\ta.com",
    "00:00:01\t007\t[q]\t1 2\t",
    "  ",
    "",
    "00:00:01\t007\t[q]\t0012 99999999999\tA.com\r",
    "00:00:01\t007\t[q　x]\t-1 2\tb.com\textra",
]


def test_default_parser(spark):
    got = _fields(parse_log(_lines(spark, LINES)))
    assert got == [
        ("00:00:01", "007", "[天气]", 1, 2, "a.com/x"),
        ("00:00:01", "007", "[天气]", 1, 2, "a.com/x"),
        ("00:00:01", "007", "[q]", 1, 2, "a.com"),
        ("00:00:01", "007", "[q]", 1, 2, "a.com"),
        ("00:00:01", "007", "[a", None, 1, "2"),
        ("00:00:01", "007", "[q]", 12, None, "A.com"),
        ("00:00:01", "007", "[q　x]", None, 2, "b.com"),
    ]


def test_positional_parser(spark):
    got = _fields(parse_log_positional(_lines(spark, LINES)))
    assert got == [
        ("00:00:01", "007", "[天气]", 1, 2, "a.com/x"),
        ("00:00:01", "007", "[天气]", 1, 2, "a.com/x"),
        ("", "00:00:01", "007", None, 1, "2"),
        ("00:00:01", "007", "", None, 1, "2"),
        ("00:00:01", "007", "[a", None, 1, "2"),
        ("00:00:01", "007", "[q]", 12, None, "A.com"),
        ("00:00:01", "007", "[q　x]", None, 2, "b.com"),
    ]


def test_log_date_from_path(spark):
    row = parse_log(_lines(spark, LINES[:1])).first()
    assert str(row.log_date) == "2026-11-02"


def test_parsed_plus_rejected_is_input(spark):
    lines = _lines(spark, LINES)
    bad = rejected_lines(lines)
    assert parse_log(lines).count() + bad.count() == len(LINES)
    counts = {r.line_no: r.field_count for r in bad.collect()}
    assert counts == {6: 5, 7: 0, 8: 0}


def test_record_ids_are_stable_and_distinct(spark):
    lines = _lines(spark, LINES[:1] * 3)
    a = {r.line_no: r.record_id for r in with_record_id(parse_log(lines)).collect()}
    b = {r.line_no: r.record_id for r in with_record_id(parse_log(lines.repartition(3))).collect()}
    assert a == b
    assert len(set(a.values())) == 3
    assert all(len(v) == 32 and all(c in "0123456789abcdef" for c in v) for v in a.values())


SITES = [
    ("women.sohu.com/20070508/n249762812.shtml", "sohu.com", "sohu.com"),
    ("peng.blog.sohu.com", "sohu.com", "sohu.com"),
    ("news.sina.com.cn/a", "sina.com.cn", "sina.com.cn"),
    ("www.pku.edu.cn/", "pku.edu.cn", "pku.edu.cn"),
    ("www.shop.com:8080/a", "shop.com", "shop.com"),
    ("www.a.com?x=1", "a.com", "a.com"),
    ("news.cctv.com/a", "news.cc", "cctv.com"),
    ("www.cnki.net/", "www.cn", "cnki.net"),
    ("bbs.community.org/t", "bbs.com", "community.org"),
    ("a.comxcn.org/", "a.comxcn", "comxcn.org"),
    ("WWW.Sohu.COM/a", "Sohu.COM", "sohu.com"),
    ("http://www.a.com/x", "http:", "a.com"),
    ("10.0.0.7:81/a", "10.0.0.7:81", "10.0.0.7"),
    ("www.abc.com.hk/", "abc.com", "www.abc.com.hk"),
    ("www.bbc.co.uk/n", "www.bbc.co.uk", "www.bbc.co.uk"),
    ("localhost", "localhost", "localhost"),
    ("/a", "", ""),
    ("/", "/", ""),
]


def test_read_text_files_numbers_lines_per_file(spark, tmp_path):
    from clickscope.sources.tables import read_log_lines

    folder = tmp_path / "dt=2026-11-02"
    folder.mkdir()
    # Made-up log files: one UTF-8, one GBK-encoded.
    (folder / "a.log").write_text("00:00:01\t1\t[q]\t1 1\ta.com\n\nline three\n", encoding="utf-8")
    got = read_log_lines(spark, str(folder / "a.log"), numbered=True).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in got] == [(1, "00:00:01\t1\t[q]\t1 1\ta.com"), (2, ""), (3, "line three")]
    assert got[0].source_file.endswith("dt=2026-11-02/a.log")
    (folder / "b.log").write_bytes("00:00:02\t2\t[天气]\t1 1\tb.com\n".encode("gbk"))
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    row = read_log_lines(spark, str(folder / "b.log"), encoding="GBK").first()
    assert "[天气]" in row.value


def test_line_numbers_survive_many_splits(spark, tmp_path):
    from clickscope.sources.tables import read_log_lines

    folder = tmp_path / "dt=2026-11-03"
    folder.mkdir()
    lines = [f"00:00:{i % 60:02d}\t{i}\t[q{i}]\t1 1\tsite{i}.com/p" for i in range(2000)]
    (folder / "big.log").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (folder / "small.log").write_text("a\nb\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_log_lines(spark, str(folder), numbered=True)
        got = {(r.source_file.rsplit("/", 1)[1], r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 2002
    assert all(got[("big.log", i + 1)] == v for i, v in enumerate(lines))
    assert got[("small.log", 1)] == "a" and got[("small.log", 2)] == "b"


def test_queries_with_spaces_are_recovered(spark):
    from clickscope.sources import raw

    # Made-up lines: (line, recovered fields or None).
    cases = [
        ("09:00:00\t12\t[two words]\t3 1\ta.com/x", ("09:00:00", "12", "[two words]", 3, 1, "a.com/x")),
        (" 09:00:00 12 [a  b\tc] 0003\t2147483647 a.com extra ", ("09:00:00", "12", "[a  b\tc]", 3, 2147483647, "a.com")),
        ("09:00:00\t12\t[a [b] c]\t3 1\ta.com", ("09:00:00", "12", "[a [b] c]", 3, 1, "a.com")),
        ("09:00:00\t12\t[a b] 1 1 x.com c] 3 1 a.com", ("09:00:00", "12", "[a b]", 1, 1, "x.com")),
        ("09:00:00\t12\t[a b] 2147483648 1 x.com c] 3 1 a.com",
         ("09:00:00", "12", "[a b] 2147483648 1 x.com c]", 3, 1, "a.com")),
        ("09:00:00\t12\t[a] b]\t3 1\ta.com", ("09:00:00", "12", "[a] b]", 3, 1, "a.com")),
        ("09:00:00\t12\t[one　word]\t3 1\ta.com", None),  # U+3000 is no white space here
        ("09:00:00\t12\t[word]\t3 1\ta.com b c] 1 1 d.com", None),
        ("09:00:00\t12\t[two words]\t3 x\ta.com", None), ("09:00:00\t12\t[two words\t3 1\ta.com", None),
        ("09:00:00\t[two words]\t3 1\ta.com", None), ("[a b] 1 2 [c d] 3 4 e.com", None), ("", None), (None, None),
    ]
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)], "line_no long, value string")
    got = {r[0]: tuple(r)[1:] for r in raw.recover_spaced_queries(lines).collect()}
    assert got == {i: fields for i, (_, fields) in enumerate(cases) if fields}
    whole = {r[0]: tuple(r)[1:] for r in raw.parse_log_whole_queries(lines).collect()}
    usual = {r[0]: tuple(r)[1:] for r in raw.parse_log(lines).collect()}
    assert whole == usual | got


def test_completions_of_ties_and_other_scripts(spark):
    from clickscope.operators.suggestions import query_completions

    # Made-up clicks: one user clicking often counts once.
    log = spark.createDataFrame(
        [("[天气]", "1"), ("[天气]", "1"), ("[天下]", "1"), ("[天下]", "2"), ("[天]", "3"), ("[]", "1"), ("[", "1"), ("x", "1"), ("[𝒳]", "1")],
        "query string, user_id string")
    assert sorted(map(tuple, query_completions(log, 2).collect())) == [
        ("天", 1, "天下", 2), ("天", 2, "天", 1), ("天下", 1, "天下", 2), ("天气", 1, "天气", 1), ("𝒳", 1, "𝒳", 1)]
