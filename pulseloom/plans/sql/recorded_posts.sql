-- Recorded lines as the bodies of flat posts.
-- uses: recording_lines
SELECT file_path, line_no, line AS body FROM recording_lines
