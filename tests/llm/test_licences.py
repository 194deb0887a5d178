"""Licence notices: short ones, full texts, order and near misses."""

from __future__ import annotations

from wakeline.llm.licences import SENTENCES, find_licences

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice,
  this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
"""
NAMES = """* Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
  products derived from this software without specific prior written permission."""

MIT = """MIT License

Copyright (c) 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS BE LIABLE.
"""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""

#: Known sentences as they are usually written, with the names that each text gives.
WRITTEN = [
    ("Copyright 2020 The Authors. All rights reserved.", ["rights"]),
    ("Released under the MIT License.", ["mit-notice"]), ("Licensed under the MIT license", ["mit-notice"]),
    ("This project is licensed under the MIT License.", ["mit-notice"]), ("name: x\nLicense: MIT\nversion: 1", ["mit-notice"]),
    ("// SPDX-License-Identifier: MIT\n#include <x.h>", ["mit-notice"]), (MIT, ["mit-grant", "mit-keep", "as-is"]),
    ("Licensed under the Apache License, Version 2.0.", ["apache-notice"]),
    ("Released under the Apache License, Version 2.0.", ["apache-notice"]),
    ("/* SPDX-License-Identifier: Apache-2.0 */", ["apache-notice"]), (APACHE, ["apache-notice", "apache-comply", "apache-copy"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl3-notice"]),
    ("Licensed under the GNU General Public License, version 3", ["gpl3-notice"]),
    ("# SPDX-License-Identifier: GPL-3.0-only\nimport os", ["gpl3-notice"]), (GPL, ["gpl-free", "gpl-hope"]),
    (BSD + NAMES, ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-notice"]), ("This work is licensed under CC BY-NC 4.0.", ["cc-by-nc-notice"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["cc-by-nc-notice"]),
    ("Licensed under CC BY 4.0.", ["cc-by-notice"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["cc-by-notice"]),
    ("Licensed under CC BY-SA 4.0.", ["cc-by-sa-notice"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["cc-by-sa-notice"]),
]

GNU = """/* This {work} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {name} as published by the
 * Free Software Foundation; either version {version} of the License, or
 * (at your option) any later version.
 */"""

#: Known sentences of further licences, with the names and the licence that each text gives.
FURTHER = [
    ("# SPDX-License-Identifier: GPL-2.0-or-later\nx", ["gpl2-notice"], "GPL-2.0"),
    ("Licensed under the GNU General Public License v2.0.", ["gpl2-notice"], "GPL-2.0"),
    (GNU.format(work="program", name="General Public License", version=2), ["gpl2-free"], "GPL-2.0"),
    ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License version 2 as\n"
     "published by the Free Software Foundation.", ["gpl2-free"], "GPL-2.0"),
    ("License: LGPL-2.1", ["lgpl2.1-notice"], "LGPL-2.1"),
    (GNU.format(work="library", name="Lesser General Public License", version=2.1), ["lgpl2.1-free"], "LGPL-2.1"),
    ("This library is licensed under the GNU Lesser General Public License, version 3.", ["lgpl3-notice"], "LGPL-3.0"),
    (GNU.format(work="library", name="Lesser General Public License", version=3), ["lgpl3-free"], "LGPL-3.0"),
    ("SPDX-License-Identifier: AGPL-3.0-only", ["agpl3-notice"], "AGPL-3.0"),
    (GNU.format(work="program", name="Affero General Public License", version=3), ["agpl3-free"], "AGPL-3.0"),
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
     " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */", ["mpl2-notice"], "MPL-2.0"),
    ("Released under the ISC License.", ["isc-notice"], "ISC"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
     "copyright notice and this permission notice appear in all copies.", ["isc-grant"], "ISC"),
    ("SPDX-License-Identifier: CC0-1.0", ["cc0-notice"], "CC0-1.0"),
    ("To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the "
     "public domain worldwide.", ["cc0-waiver"], "CC0-1.0"),
    ("License: Unlicense", ["unlicense-notice"], "Unlicense"),
    ("SPDX-License-Identifier: BSD-3-Clause", ["bsd3-notice"], "BSD-3-Clause"),
    ("Released under the 2-Clause BSD License.", ["bsd2-notice"], "BSD-2-Clause"),
    ("This is free and unencumbered software released into the public domain.", ["unlicense-free"], "Unlicense"),
]


def test_further_licences(documents):
    got = find_licences(documents([(k, text) for k, (text, _, _) in enumerate(FURTHER)])).orderBy("doc_id").collect()
    assert [(r.sentences, r.licences) for r in got] == [(names, [licence]) for _, names, licence in FURTHER]


def test_sentences_as_they_are_written(documents):
    got = {r.doc_id: r for r in find_licences(documents([(k, text) for k, (text, _) in enumerate(WRITTEN)])).collect()}
    assert {k: r.sentences for k, r in got.items()} == {k: names for k, (_, names) in enumerate(WRITTEN)}
    assert all(r.licences for r in got.values())
    assert {name for _, names, *_ in WRITTEN + FURTHER for name in names} == set(SENTENCES)


def test_licences(documents):
    cases = [
        (None, []), ("", []), ("x" * 100000, []), ("My licence to drive.", []),
        ("Some text.\nReleased under the MIT License.\nMore text.", ["MIT"]),
        ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("a b c\nLicensed under CC BY-NC 4.0.\nAll rights reserved.", ["All rights reserved", "CC-BY-NC-4.0"]),
        ("First line without a stop\nThis work is licensed under the GNU General Public License, version 3.\nx", ["GPL-3.0"]),
        (BSD, ["BSD-2-Clause"]), (BSD + NAMES, ["BSD-3-Clause"]), (NAMES + "\n\n" + BSD, ["BSD-2-Clause"]),
        (BSD.split("\n\n")[1], []), ("It is not licensed under the MIT License.", []),
        ("MIT License. Released under the MIT License. Released under the MIT License.", ["MIT"]),
    ]
    docs = documents([(k, text) for k, (text, _) in enumerate(cases)])
    got = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    assert got == {k: licences for k, (_, licences) in enumerate(cases)}
    assert find_licences(documents([])).count() == 0


def test_everyday_notices(documents):
    holder = NAMES.replace("the copyright holder", "Example Widgets, Inc.")
    assert holder != NAMES
    cases = [
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", ["MIT"]),
        ("## License\n\nMIT License. See LICENSE for details", []), ("The code is released under the MIT license, see LICENSE.", ["MIT"]),
        ("# SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]), ("// SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]), ("SPDX-License-Identifier: (MIT AND BSD-2-Clause) OR GPL-2.0-or-later",
                                                                             ["BSD-2-Clause", "GPL-2.0", "MIT"]),
        ("This project is licensed under the Apache License 2.0.", ["Apache-2.0"]), ("License: Apache-2.0", ["Apache-2.0"]),
        (BSD + holder, ["BSD-3-Clause"]), ("It is licensed under the MIT License or so they say", []),
    ]
    got = [r.licences for r in find_licences(documents([(k, text) for k, (text, _) in enumerate(cases)])).orderBy("doc_id").collect()]
    assert got == [licences for _, licences in cases]
