"""Default licence phrases and notice templates."""

# Maps each phrase to its label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Pairs of label and standard notice text. Key phrases, in brackets, are required for a match.
TEMPLATES = (
    (
        "agpl-3.0",
        "Licensed under the GNU [Affero General Public License], [version 3].",
    ),
    ("apache-2.0", "Licensed under the [Apache License], Version [2.0]."),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are"
        " permitted] provided that the following conditions are met.",
    ),
    (
        "bsd-3-clause",
        "[Neither the name] of the copyright holder nor the names of its contributors may be used"
        " to [endorse or promote products] derived from this software without specific prior"
        " written permission.",
    ),
    ("cc-by-4.0", "Licensed under [CC BY 4.0]."),
    (
        "cc-by-4.0",
        "Licensed under a [Creative Commons Attribution 4.0] International License.",
    ),
    ("cc-by-nc-4.0", "Licensed under [CC BY-NC 4.0]."),
    (
        "cc-by-nc-4.0",
        "Licensed under a [Creative Commons Attribution-NonCommercial 4.0] International License.",
    ),
    ("cc-by-nc-sa-4.0", "Licensed under [CC BY-NC-SA 4.0]."),
    ("cc-by-nd-4.0", "Licensed under [CC BY-ND 4.0]."),
    ("cc-by-sa-4.0", "Licensed under [CC BY-SA 4.0]."),
    (
        "cc-by-sa-4.0",
        "Licensed under a [Creative Commons Attribution-ShareAlike 4.0] International License.",
    ),
    ("cc0-1.0", "[CC0 1.0] Universal Public Domain Dedication."),
    ("gpl-2.0", "Licensed under the [GNU General Public License], [version 2]."),
    (
        "gpl-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of"
        " the [GNU General Public License] as published by the Free Software Foundation; either"
        " [version 2] of the License, or (at your option) any later version.",
    ),
    ("gpl-3.0", "Licensed under the [GNU General Public License], [version 3]."),
    (
        "gpl-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the [GNU General Public License] as published by the Free Software Foundation, either"
        " [version 3] of the License, or (at your option) any later version.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software [for any purpose with or"
        " without fee] is [hereby granted], provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    ("lgpl", "Under the terms of the GNU [Lesser General Public License]."),
    ("mit", "Released under the [MIT License]."),
    ("mit", "Licensed under the [MIT License]."),
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " [without restriction], including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0].",
    ),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain].",
    ),
)
