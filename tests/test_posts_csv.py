"""Posts CSV files round-trip with quoted newlines, doubled quotes, nulls and file order."""

import os
import tempfile

from postscape.plans.stages import conform_posts
from postscape.sources.posts_csv import read_posts


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_read_posts_keeps_text_and_orders_rows(spark):
    folder = tempfile.mkdtemp(prefix="posts-csv-")
    # Made-up posts for the test.
    write(folder, "part-a.csv", 'id,text,created_at\n1,"line one\nline two",2025-01-01\n2,"say ""hi"" now",NA\n')
    write(folder, "part-b.csv", 'id,text,created_at\n,"  spaced  ",\n4,नमस्ते दुनिया,null\n')
    df = read_posts(spark, folder)
    rows = [tuple(r) for r in df.orderBy("seq").collect()]
    assert rows == [(0, "1", "line one\nline two", "2025-01-01"), (1, "2", 'say "hi" now', None),
                    (2, None, "  spaced  ", None), (3, "4", "नमस्ते दुनिया", None)]


def test_missing_id_is_position_before_filters(spark):
    folder = tempfile.mkdtemp(prefix="posts-csv-")
    write(folder, "p.csv", "text\nfirst post\n\nthird post\n")
    out = conform_posts(read_posts(spark, folder))
    assert [(r.seq, r.id, r.created_at) for r in out.orderBy("seq").collect()] == [(0, "0", ""), (1, "1", "")]
