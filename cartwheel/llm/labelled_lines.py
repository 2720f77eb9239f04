"""Lines in which personal data is marked, to learn from.  All of it is made up; the card numbers are public test numbers."""

_MARKED = """
phone: 212-555-0147 | (212) 555-0147 | 555-0182 | 030 5550 0147 | 0171 5550147 | 0171/5550147 | 030/555014 | 212.555.0163
phone: 01 55 55 01 47 | 4155550133 | 646 555 0120 | (030) 555 0147 | 415-5550188 | 06 55 55 01 22 | 089-5550-133 | 2125550177
phone: +1 (310) 555-0199 | +44 20 7946 0958 | +49 30 5550147 | +33 1 55 55 01 47 | +1 (826) 555-0181 | +1-212-555-0100
phone: 0151 5550188 | 0160 5550123 | 040 555012 | 0221 5550174 | (212) 555-0190 | (702) 555-0116
email: max@desk | eva@kitchen | anna@example.com | jonas.weber42@mail3.example.org | root@localhost | li.wei@intranet | thed.07@mail8.example.com | desk@server1
ip: 192.0.2.17 | 198.51.100.4 | 203.0.113.250 | 2001:db8::17 | 2001:db8:0:1::2 | 70.23.22.57
card: 4000056655665556 | 5105105105105100 | 6011000990139424 | 2223003122003222 | 5200828282828210
card: 4111 1111 1111 1111 | 5555555555554444 | 4242-4242-4242-4242 | 3782 822463 10005 | 4012888888881881 | 378282246310005
"""
#: What stands around a mark; where there are two, they follow each other without a word between them.
_AROUND = """
Call me at {} after six.
her number, {}, was on the card
and then {} rang twice
Write to {} today or wait until Monday.
{} is the new one, the old one is dead
It reads {}: please check.
the. In {} the, of
From {} {} and then home.
it was {} {} of the other
NOTE!! {}!! AND!! THEN!!
that### {}$$$ with*** the%%%
or to {}
"""
_PLAIN = """
We met on 2024-01-31 at noon.
The train leaves at 10:45 from track 7.
It was 31.01.2024, a cold day.
Born 12/05/1987 in Lyon.
Released under the licence CC BY-NC 4.0.
Licensed under the GNU General Public License, version 3.
Use version 3.11.2 or later.
See section 4.3 and table 12.
The price fell from $1,299.99 to $999.
It costs 12 500 euros, not 15 000.
About 1 234 567 people live there.
ISBN 978-0-306-40615-7, 320 pages.
Order #10023498 was sent on Monday.
Invoice 2024-000123 is open.
Flight 4521 lands at 18:05.
The years 1990-1999 were dry.
Scores were 3-2, 4-1 and 10-0.
He lives at 221 Baker Street, 10115 Berlin.
51.5074, -0.1278 is in London.
Ask @anna or @jonas42 about it.
Dinner @ 8, bring wine.
5 apples @ 3 euros
@property and @cache are decorators
3 + 4 = 7 and 12 * 12 = 144
x1 = 0.25; y2 = 17.5
commit 9f3a0b7c2d1e4f5a6b7c8d9e0f1a2b3c4d5e6f70 broke it
token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" in the file
key ABCD1EFG2HIJ3KLM4NOP was revoked
password=1a2b3c4d5e6f7a8b9c in plain text
id 550e8400-e29b-41d4-a716-446655440000 not found
Part no. 88-1234-567 is sold out.
Room 101, floor 3, 2nd door.
The 100 best songs of 2023
population 83200000 in 2022
serial 123456789012 on the back
timestamp 1704067200 means midnight
ratio 16:9 at 1920x1080
and 42 of the others
the. 17 and, 230 of that
On 5 May 1821 he died.
MP3, H2O and CO2
chapter 12.
the of 9807915762804 and
"""


def _lines() -> tuple[str, ...]:
    """Every mark in four of the surroundings and before the next one, and the plain lines."""
    marks = [f"[{kind} {text}]" for kind, texts in (line.split(": ", 1) for line in _MARKED.strip().split("\n")) for text in texts.split(" | ")]
    around = _AROUND.strip().split("\n")
    lines = [around[(i + 3 * j) % len(around)].format(mark, marks[i - 7 * (j + 1)]) for i, mark in enumerate(marks) for j in range(4)]
    lines += [f"the of {one} {other} and" for one, other in zip(marks, marks[1:])]
    return (*lines, *_PLAIN.strip().split("\n"))


LINES = _lines()
