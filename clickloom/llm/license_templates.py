"""Default templates for licence scanning: common licence names and their published notices."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.columns import create_small_dataframe

NOTICE_MIN_SCORE = 0.8

# Phrases that name a licence or reserve all rights, mapped to their labels. These require an exact match.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "mit licence": "mit",
    "apache licence": "apache",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache": "apache",
    "spdx license identifier gpl": "gpl",
    "spdx license identifier lgpl": "lgpl",
    "spdx license identifier agpl": "agpl",
    "spdx license identifier mpl": "mpl",
    "spdx license identifier bsd": "bsd",
    "cc0 1.0": "cc0",
    "cc by 3.0": "cc-by",
    "cc by 4.0": "cc-by",
    "cc by-sa": "cc-by-sa",
    "cc by-nd": "cc-by-nd",
    "cc by-nc": "cc-by-nc",
    "creative commons attribution 4.0": "cc-by",
    "creative commons attribution-sharealike": "cc-by-sa",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "all rights reserved": "rights-reserved",
}

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as
    published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
    This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.
"""

# Licence grant text, keyed by label. These use fuzzy matching because copies are often slightly reworded.
NOTICES = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.
    """,
    "apache": """
        you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.
    """,
    "gpl": _GNU_NOTICE.format(kind="General", work="program"),
    "lgpl": _GNU_NOTICE.format(kind="Lesser General", work="library"),
    "agpl": _GNU_NOTICE.format(kind="Affero General", work="program"),
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
    """,
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.
    """,
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.
    """,
}

TEMPLATE_SCHEMA = "name string, label string, text string, min_score double"


def create_default_templates(spark: SparkSession) -> DataFrame:
    """Build the templates DataFrame for `scan_licenses` from `PHRASES` and `NOTICES`. Phrases use their text as the name."""
    rows = [(phrase, label, phrase, 1.0) for phrase, label in PHRASES.items()]
    rows += [
        (f"{label} notice", label, text, NOTICE_MIN_SCORE)
        for label, text in NOTICES.items()
    ]
    return create_small_dataframe(spark, rows, TEMPLATE_SCHEMA).coalesce(1)
