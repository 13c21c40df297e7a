"""Licence recognition on the standard notices, with made-up holders."""

import pytest

from lapsewise.llm import licenses

APACHE = """Copyright 2020 Jo Doe. All Rights Reserved.

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
MIT = """Copyright (c) 2020 Jo Doe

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
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
BSD_2 = """Copyright (c) 2020, Jo Doe
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY ARE DISCLAIMED."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
LGPL = GPL.replace("program is free software:", "library is free software;").replace("GNU General", "GNU Lesser General").replace("version 3", "version 2.1")


@pytest.mark.parametrize("text, licence", [
    (APACHE, "Apache-2.0"), (MIT, "MIT"), (BSD_2 + BSD_END, "BSD-2-Clause"), (BSD_3 + BSD_END, "BSD-3-Clause"), (GPL, "GPL-3"), (LGPL, "LGPL-2.1")])
def test_standard_notices(text, licence):
    commented = "/*\n" + "\n".join(f" * {line}".rstrip() for line in text.split("\n")) + "\n */\nint main;"
    for given in (text, commented, text.replace("\n", "\r\n"), f"A title\n{text}\n\nMore text."):
        assert licenses.scan(given)[0] == [licence]


def test_lines_without_closing_punctuation():
    assert licenses.scan("A title\nReleased under the MIT License\nMore text")[0] == ["MIT"]
    assert licenses.scan("Copyright 2020 Jo Doe\nAll rights reserved")[0] == ["Proprietary"]
