"""Hand-written log lines and their expected results.

Every line is made up for the tests.  ``H`` stands for the header
``2024-01-15 10:00:00 TAB - TAB app.api.click`` and ``|`` for a TAB.
"""

from __future__ import annotations

HEADER = "2024-01-15 10:00:00|-|app.api.click"
REPORT_DATE = "2024-01-15"
CHANNELS = [f"ch{i}" for i in range(10)]

GOLDEN = [
    "H|client_id:3|action:live_numbers|topic_tag:a;b|type:1|with_gps:1|with_cover:0|anti_shake:1",
    "H|client_id:4|action:live_numbers|topic_tag:|type:1|with_gps:0|with_cover:0|anti_shake:2",
    "H|action:live_numbers",
    "H|client_id:1|action:live_numbers|type:2",
    "H|client_id:3|client_id:9|client_id:4|action:live_numbers|type:2",
    "H|client_id:|action:live_numbers|type:2",
    "2024-01-14 23:59:59|-|app.api.click|action:live_at|mid:u1",
    "2024-01-15 10:00:00|-|APP.API.Click|action:live_at|mid:u1",
    "2024-01-15 10:00:00|-|app.api.other|action:view|mid:u1",
    "2024-1-15|-|app.api.click|action:live_at|mid:u2",
    "action:click|mid:u9",
    'H|action:click|mid:u1|gid:g1|channel_position:["p","ch1","s"]',
    'H|action:click|mid:u1|gid:g1|channel_position:["p","ch1","s"]',
    'H|action:click|mid:|gid:|channel_position:["p","ch1","s"]',
    'H|action:click|mid:u2|gid:g2|channel_position:["p","ch1"]',
    'H|action:click|mid:u2|gid:null|channel_position:["p","ch11","s"]',
    "H|action:click|mid:u2|gid:g2|channel_position:oops",
    'H|action:view|mid:u3|channel_position:["p","ch2","s"]|url:http://h:80/a',
    "H|action:bubble_click|bubble_type:1|screen_type:full|mid:u1",
    "H|action:bubble_click|bubble_type:1",
    "H|action:bubble_click|screen_type:full|mid:u1",
    "H|action:view|action:live_at|mid:u1|mid:u2",
    "H|action:live_at|action",
    "H|action:live_share|status:1|mid:u1",
    "H|action:live_share|status:2|mid:u2",
    "H|action:live_topic_click|mid:u1",
    "H|action:live_with_beauty|beauty:50",
    "H|action:live_with_beauty|beauty:050",
    "H|action:live_with_beauty|beauty:",
    "H|action:app_tab_click|pid:home",
    "H|action:app_tab_click",
    "H|action:live_room|mid:u1",
    "H|action:live_duration|init_module:feed|duration:30",
    "H|action:live_duration|init_module:feed|duration:12",
    "H|action:live_preview_entrance_click|mid:u4",
]


def line(raw: str) -> str:
    if raw.startswith("H|"):
        raw = HEADER + raw[1:]
    return raw.replace("|", "\t")


LINES = [line(r) for r in GOLDEN]

# Expected report file, ``|`` for TAB; groups inside a metric sorted by value.
REPORT = """2024-01-15|live_numbers|topic_tag|1|1
2024-01-15|live_numbers|topic_tag|0|2
2024-01-15|live_numbers|type||1
2024-01-15|live_numbers|type|1|2
2024-01-15|live_numbers|with_gps|1|1
2024-01-15|live_numbers|with_gps|0|1
2024-01-15|live_numbers|with_cover|1|0
2024-01-15|live_numbers|with_cover|0|2
2024-01-15|live_numbers|anti_shake|1|1
2024-01-15|live_numbers|anti_shake|0|0
2024-01-15|app_channel_switch|click|ch1|2|1
2024-01-15|bubble_click|bubble_type|1|2|2
2024-01-15|bubble_click|screen_type|full|2|1
2024-01-15|live_topic_click|1|1
2024-01-15|live_preview_entrance_click|1|1
2024-01-15|live_only_host|0|0
2024-01-15|live_share|1|1|1
2024-01-15|live_share|0|0|0
2024-01-15|live_at|3|2
2024-01-15|live_with_beauty|050|1
2024-01-15|live_with_beauty|50|1""".split("\n")

EXTRA = """2024-01-15|app_tab_click||1
2024-01-15|app_tab_click|home|1
2024-01-15|live_room|1|1
2024-01-15|live_duration|feed|2|42
2024-01-15|app_channel_switch|view|ch2|1|1""".split("\n")


def numbers(spec: str) -> list[str]:
    """Golden lines by their 1-based numbers."""
    return [LINES[int(n) - 1] for n in spec.split()]
