"""Hand-made raw rows covering the cleaning and report edge cases (all invented)."""

TRACK_HEADER = ["id", "name", "duration_ms", "id_artists", "release_date", "danceability", "energy"]
TRACK_ROWS = [
    ["t01", "One minute", "60000", "['a1']", "1999-03-15", "0.499", "0.9"],
    ["t02", ' "Duo", live\nside B ', "200000", "['a1', 'a2']", "1999-07", "0.5", "0.9"],
    ["t03", "Zero followers", "200000", "['a3']", "1999", "0.6", "0.2"],
    ["t04", "Null followers", "200000", "['a4']", "2000-01-01", "0.601", "0.3"],
    ["t05", "Mixed", "200000", "['a2', 'a3', 'a4']", "2000-02-29", "1.0", "0.4"],
    ["t06", "Unknown artist", "200000", "['zz']", "2000-12-31", "1.01", "0.8"],
    ["t07", "Credited twice", "200000", "['a1', 'a1']", "2001", None, "0.1"],
    ["t08", "No credits", "200000", "[]", "2002", "abc", None],
    ["t09", "Negative", "200000", "['a2', 'a7']", "2001-05-05", "-0.1", "0.05"],
    ["t10", "Bad date", "200000", "['a2']", "n/a", "0.7", "1.0"],
    ["t11", None, "200000", "['a5']", "1999", "0.7", "1.0"],
    ["t12", " \t", "200000", "['a5']", "1999", "0.7", "1.0"],
    ["t13", "Too short", "59999", "['a5']", "1999", "0.7", "1.0"],
    ["t14", "No duration", None, "['a5']", "1999", "0.7", "1.0"],
    ["t15", "Unclosed list", "200000", "['a5'", "1999", "0.7", "1.0"],
    ["t16", "Trailing junk", "200000", "['a5'] junk", "1999", "0.7", "1.0"],
    ["t17", "Not a list", "200000", "'a5'", "1999", "0.7", "1.0"],
]

ARTIST_HEADER = ["id", "followers"]
ARTIST_ROWS = [
    ["a1", "100.0"], ["a2", "50.0"], ["a3", "0.0"], ["a4", None],
    ["a5", "7.0"], ["a6", "9.0"], ["a7", "-60.0"],
]

# Expected per kept track: (year, month, day), band, followers total, positive-only total.
# None for a total means the track is absent from that report; "NULL" a NULL total.
EXPECTED = {
    "t01": ((1999, 3, 15), "Low", 100.0, 100.0),
    "t02": ((1999, 7, 1), "Medium", 150.0, 150.0),
    "t03": ((1999, 1, 1), "Medium", 0.0, None),
    "t04": ((2000, 1, 1), "High", "NULL", None),
    "t05": ((2000, 2, 29), "High", 50.0, 50.0),
    "t06": ((2000, 12, 31), "Unknown", None, None),
    "t07": ((2001, 1, 1), "Low", 200.0, 200.0),
    "t08": ((2002, 1, 1), "Unknown", None, None),
    "t09": ((2001, 5, 5), "Low", -10.0, 50.0),
    "t10": ((None, None, None), "High", 50.0, 50.0),
}
MOST_ENERGETIC = {"t01", "t02", "t06", "t07"}
