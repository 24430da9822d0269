"""License wording to look for, in a small markup.

``[...]`` encloses optional wording, ``{n}`` stands for up to ``n`` words of any
text (names, years). Case and punctuation do not count. A template begins with
words that are neither.
"""

from __future__ import annotations

#: Phrases that name a license, with its label.
MENTIONS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that say which version of a license holds, with its label.
NOTICES = [
    ("gpl-2.0", "GNU General Public License [as published by the Free Software Foundation] [either] version 2"),
    ("gpl-3.0", "GNU General Public License [as published by the Free Software Foundation] [either] version 3"),
    ("lgpl", "GNU Lesser General Public License [as published by the Free Software Foundation] [either] version {1}"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 [(the \"License\"); you may not use this file except in compliance with the License]"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v[ersion] 2.0"),
    ("cc-by-nc", "CC BY-NC[-SA][-ND] [{2}]"),
    ("cc-by-sa", "CC BY-SA [{2}]"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial [{2}] [International] License"),
    ("cc-by", "Creative Commons Attribution [{2}] [International] License"),
]

AS_IS = """ THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE {12} BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_END = """ THIS SOFTWARE IS PROVIDED BY {12} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

#: Whole license texts, with their labels.
TEXTS = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
[(including the next paragraph)] shall be included in all copies or substantial portions of the Software.""" + AS_IS),
    ("isc", """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-2-clause", BSD_START + BSD_END),
    ("bsd-3-clause", BSD_START + """ [3.] Neither the name of {12} nor the names of {3} contributors may be used to endorse or
promote products derived from this software without specific prior written permission.""" + BSD_END),
    ("zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the author[s] be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"""),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means."""),
]
